WITH bookings AS (
    SELECT game_id, count(*) OVER (PARTITION BY league_id, week, team) AS sides FROM $games_to_teams
)
SELECT game_id, 'lone_score' AS problem, league_id, week
FROM $current_results WHERE (home_points IS NULL) <> (away_points IS NULL)
UNION ALL
SELECT game_id, 'negative_stat', league_id, week
FROM $current_results
WHERE least(home_points, away_points, home_fumbles, away_fumbles, home_penalty_yards, away_penalty_yards) < 0
UNION ALL
SELECT game_id, 'double_booked', league_id, week
FROM $current_results WHERE game_id IN (SELECT game_id FROM bookings WHERE sides > 1)
UNION ALL
SELECT game_id, 'differs_from_schedule', c.league_id, c.week
FROM $current_results c JOIN season_schedule s USING (game_id)
WHERE (c.league_id, c.week, c.home_team, c.away_team) <> (s.league_id, s.week, s.home_team, s.away_team)
UNION ALL
SELECT game_id, 'not_scheduled', league_id, week FROM $current_results ANTI JOIN season_schedule USING (game_id)
UNION ALL
SELECT game_id, 'not_in_sheet', league_id, week FROM season_schedule ANTI JOIN $current_results USING (game_id)
