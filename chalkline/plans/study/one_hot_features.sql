WITH ranked AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY category) AS category_no,
        dense_rank() OVER (ORDER BY league_id, team) AS team_no,
        dense_rank() OVER (ORDER BY league_id, opponent) AS opponent_no
    FROM $study_features
)
SELECT
    league_id, season, week, team,
    category_no - 1 AS category_slot,
    max(category_no) OVER () + team_no - 1 AS team_slot,
    max(category_no) OVER () + max(team_no) OVER () + opponent_no - 1 AS opponent_slot,
    max(category_no) OVER () + max(team_no) OVER () + max(opponent_no) OVER () AS width
FROM ranked
