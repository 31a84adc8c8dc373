SELECT
    league_id, season, week, team,
    row_number() OVER w AS row_no,
    (ntile(3) OVER w)::INT AS fold_of_3,
    (ntile(5) OVER w)::INT AS fold_of_5,
    (ntile(8) OVER w)::INT AS fold_of_8
FROM $study_features
WINDOW w AS (ORDER BY league_id, team, season, week)
