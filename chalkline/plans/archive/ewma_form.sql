-- A weight of 1.5^n for the nth row is proportional to (2/3)^k for a value k rows back.
WITH weighted AS (
    SELECT *, pow(1.5, row_number() OVER (PARTITION BY league_id, team ORDER BY season, week)) AS weight
    FROM $archive_rows
)
SELECT
    league_id, season, week, team,
    sum(weight * points) OVER w
        / sum(weight) FILTER (points IS NOT NULL) OVER w AS ewma_points,
    sum(weight * points_allowed) OVER w
        / sum(weight) FILTER (points_allowed IS NOT NULL) OVER w AS ewma_points_allowed,
    sum(weight * penalty_yards) OVER w
        / sum(weight) FILTER (penalty_yards IS NOT NULL) OVER w AS ewma_penalty_yards
FROM weighted
WINDOW w AS (PARTITION BY league_id, team ORDER BY season, week)
