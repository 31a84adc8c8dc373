SELECT
    h.league_id, h.season, h.week, h.team AS home_team, h.opponent AS away_team,
    h.points, h.points_allowed, h.vegas_spread,
    h.interceptions AS h_interceptions, h.sacks AS h_sacks, h.fumbles AS h_fumbles, h.penalty_yards AS h_penalty_yards,
    a.interceptions AS a_interceptions, a.sacks AS a_sacks, a.fumbles AS a_fumbles, a.penalty_yards AS a_penalty_yards
FROM $archive_rows h
LEFT JOIN (SELECT * FROM $archive_rows WHERE NOT at_home) a
    ON a.league_id = h.league_id AND a.season = h.season AND a.week = h.week
    AND a.team = h.opponent AND a.opponent = h.team
WHERE h.at_home
