SELECT
    league_id, season, week, team,
    CASE WHEN count(points) OVER w >= 2 THEN avg(points) OVER w END AS mean_points,
    CASE WHEN count(fumbles) OVER w >= 2 THEN avg(fumbles) OVER w END AS mean_fumbles,
    CASE WHEN count(interceptions) OVER w >= 2 THEN avg(interceptions) OVER w END AS mean_interceptions,
    CASE WHEN count(sacks) OVER w >= 2 THEN avg(sacks) OVER w END AS mean_sacks,
    CASE WHEN count(points) OVER w >= 2 THEN sum(points::DOUBLE) OVER w END AS sum_points,
    CASE WHEN count(fumbles) OVER w >= 2 THEN sum(fumbles::DOUBLE) OVER w END AS sum_fumbles,
    CASE WHEN count(interceptions) OVER w >= 2 THEN sum(interceptions::DOUBLE) OVER w END AS sum_interceptions,
    CASE WHEN count(sacks) OVER w >= 2 THEN sum(sacks) OVER w END AS sum_sacks
FROM $archive_rows
WINDOW w AS (PARTITION BY league_id, team ORDER BY season, week ROWS 4 PRECEDING)
