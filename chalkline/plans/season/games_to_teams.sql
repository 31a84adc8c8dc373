SELECT
    game_id, true AS at_home, league_id, week, home_team AS team, away_team AS opponent,
    home_points AS points, away_points AS points_allowed, if(isnan(vegas_spread), NULL, vegas_spread) AS vegas_spread,
    home_fumbles AS fumbles, home_penalty_yards AS penalty_yards
FROM $current_results
UNION ALL
SELECT
    game_id, false, league_id, week, away_team, home_team,
    away_points, home_points, 0 - if(isnan(vegas_spread), NULL, vegas_spread),
    away_fumbles, away_penalty_yards
FROM $current_results
