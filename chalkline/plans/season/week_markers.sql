SELECT
    league_id, week,
    count(*) AS games,
    (sum(count(*)) OVER (PARTITION BY league_id ORDER BY week))::BIGINT AS games_to_date,
    first(game_date ORDER BY game_id) FILTER (day_of_week = 'Sunday') AS sunday_date,
    max(game_id) AS tiebreaker_game_id,
    arg_max(home_team, game_id) AS tiebreaker_home,
    arg_max(away_team, game_id) AS tiebreaker_away
FROM season_schedule
GROUP BY league_id, week
