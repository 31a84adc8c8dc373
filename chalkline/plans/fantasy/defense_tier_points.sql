SELECT
    league_id, team,
    count(points_allowed) AS games,
    sum(CASE
        WHEN points_allowed = 0 THEN 10
        WHEN points_allowed BETWEEN 1 AND 6 THEN 7
        WHEN points_allowed BETWEEN 7 AND 13 THEN 4
        WHEN points_allowed BETWEEN 14 AND 20 THEN 1
        WHEN points_allowed BETWEEN 28 AND 34 THEN -1
        WHEN points_allowed >= 35 THEN -4
        ELSE 0
    END)::BIGINT AS tier_points
FROM $archive_rows
WHERE season = 2014 AND week <= 17
GROUP BY league_id, team
