SELECT DISTINCT league_id, season, week, team, opponent, points, points_allowed,
    coalesce(abs(points::BIGINT - points_allowed) > 2147483647, false) AS spread_lost
FROM team_games
WHERE points < 0 OR points_allowed < 0 OR points > 70 OR points_allowed > 70
