SELECT
    league_id, week,
    row_number() OVER (PARTITION BY league_id, week ORDER BY game_id)::INT AS line_no,
    game_id, day_of_week, home_team, NULL::VARCHAR AS home_mark, away_team, NULL::VARCHAR AS away_mark,
    game_id = tiebreaker_game_id AS is_tiebreaker,
    sunday_date,
    'Week ' || week || coalesce(' (Sunday is ' || sunday_date || ')', '') AS title
FROM season_schedule JOIN $week_markers USING (league_id, week)
