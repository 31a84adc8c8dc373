WITH sides AS (
    SELECT * FROM $games_to_teams
    QUALIFY row_number() OVER (PARTITION BY league_id, team, week ORDER BY game_id DESC, at_home DESC) = 1
)
SELECT
    league_id, season, week, team, opponent, at_home, points, points_allowed, spread, vegas_spread,
    interceptions, sacks, fumbles, penalty_yards
FROM $archive_rows
WHERE season < 2015
UNION ALL
SELECT
    league_id, 2015, week, team, opponent, coalesce(at_home, true), points, points_allowed, points - points_allowed,
    vegas_spread, NULL, NULL, fumbles, penalty_yards
FROM (SELECT DISTINCT league_id, team FROM sides)
JOIN (SELECT DISTINCT league_id, week FROM sides) USING (league_id)
LEFT JOIN sides USING (league_id, team, week)
