SELECT
    league_id, season, week, home_team, true AS at_home, home_team AS team, away_team AS opponent,
    points, spread, vegas_spread, COLUMNS('^h_(.*)') AS '\1', COLUMNS('^a_(.*)') AS 'o_\1'
FROM $matchup_features
UNION ALL
SELECT
    league_id, season, week, home_team, false, away_team, home_team,
    points_allowed, -spread, 0 - vegas_spread, COLUMNS('^a_'), COLUMNS('^h_')
FROM $matchup_features
WHERE away_team IS NOT NULL
