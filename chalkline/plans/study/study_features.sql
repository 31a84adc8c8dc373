-- A weight of 1.5^n for the nth row is proportional to (2/3)^k for a value k rows back.
WITH weighted AS (
    SELECT *, pow(1.5, row_number() OVER (PARTITION BY league_id, team ORDER BY season, week)) AS weight
    FROM $archive_rows
), form AS (
    SELECT
        *,
        week <> 1 AND lag(spread) OVER (PARTITION BY league_id, team, season ORDER BY week) IS NULL AS rested,
        CASE WHEN count(points) OVER five >= 2 THEN avg(points) OVER five END AS scored,
        CASE WHEN count(fumbles) OVER five >= 2 THEN avg(fumbles) OVER five END AS fumbled,
        CASE WHEN count(interceptions) OVER five >= 2 THEN sum(interceptions::DOUBLE) OVER five END AS thrown,
        sum(weight * penalty_yards) OVER past
            / sum(weight) FILTER (penalty_yards IS NOT NULL) OVER past AS penalized
    FROM weighted
    WINDOW
        five AS (PARTITION BY league_id, team ORDER BY season, week ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        past AS (PARTITION BY league_id, team ORDER BY season, week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), complete AS (
    SELECT * FROM form WHERE scored + fumbled + thrown + penalized IS NOT NULL
)
SELECT
    t.league_id, t.season, t.week, t.team, t.opponent, t.category, t.at_home, t.spread, t.spread > 0 AS win,
    t.rested AS t_last_week_bye, t.scored AS t_avg_points, t.fumbled AS t_avg_fumbles,
    t.thrown AS t_sum_interceptions, t.penalized AS t_ewma_penalty_yards,
    o.rested AS o_last_week_bye, o.scored AS o_avg_points, o.fumbled AS o_avg_fumbles,
    o.thrown AS o_sum_interceptions, o.penalized AS o_ewma_penalty_yards
FROM complete t
JOIN complete o
    ON o.league_id = t.league_id AND o.season = t.season AND o.category = t.category AND o.week = t.week
    AND o.team = t.opponent AND o.opponent = t.team
WHERE t.spread IS NOT NULL
