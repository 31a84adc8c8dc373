-- A weight of 1.5^n for the nth row is proportional to (2/3)^k for a value k rows back.
WITH weighted AS (
    SELECT *, pow(1.5, row_number() OVER (PARTITION BY league_id, team ORDER BY season, week)) AS weight
    FROM $team_week_panel
)
SELECT
    league_id, season, week, team,
    week <> 1 AND lag(spread) OVER (PARTITION BY league_id, team, season ORDER BY week) IS NULL AS last_week_bye,
    CASE WHEN count(fumbles) OVER five >= 2 THEN avg(fumbles) OVER five END AS avg_fumbles,
    CASE WHEN count(interceptions) OVER five >= 2 THEN avg(interceptions) OVER five END AS avg_interceptions,
    CASE WHEN count(sacks) OVER five >= 2 THEN avg(sacks) OVER five END AS avg_sacks,
    sum(weight * penalty_yards) OVER past
        / sum(weight) FILTER (penalty_yards IS NOT NULL) OVER past AS ewma_penalty_yards,
    sum(weight * points) OVER past
        / sum(weight) FILTER (points IS NOT NULL) OVER past AS ewma_points,
    sum(weight * points_allowed) OVER past
        / sum(weight) FILTER (points_allowed IS NOT NULL) OVER past AS ewma_points_allowed
FROM weighted
WINDOW
    five AS (PARTITION BY league_id, team ORDER BY season, week ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    past AS (PARTITION BY league_id, team ORDER BY season, week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
