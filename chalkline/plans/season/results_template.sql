SELECT
    game_id, league_id, week, game_date, nullif(day_of_week, '') AS day_of_week,
    nullif(home_team, '') AS home_team, NULL::INT AS home_points,
    nullif(away_team, '') AS away_team, NULL::INT AS away_points,
    NULL::DOUBLE AS vegas_spread,
    NULL::INT AS home_fumbles, NULL::INT AS home_penalty_yards,
    NULL::INT AS away_fumbles, NULL::INT AS away_penalty_yards
FROM season_schedule
