SELECT
    league_id, season, week, team,
    lag(points) OVER w AS lag1_points,
    lag(opponent) OVER w AS lag1_opponent,
    lag(points, 2) OVER w AS lag2_points,
    lead(points) OVER w AS lead1_points,
    lead(opponent) OVER w AS lead1_opponent
FROM $archive_rows
WINDOW w AS (PARTITION BY league_id, team ORDER BY season, week)
