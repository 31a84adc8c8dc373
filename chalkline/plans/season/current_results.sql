SELECT
    game_id, league_id, entry_id, saved_at, week, game_date, day_of_week,
    home_team, home_points, away_team, away_points, vegas_spread,
    home_fumbles, home_penalty_yards, away_fumbles, away_penalty_yards,
    CASE WHEN home_points IS NOT NULL AND away_points IS NOT NULL THEN 'played' ELSE 'upcoming' END AS state
FROM result_entries
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY saved_at DESC, entry_id DESC) = 1
