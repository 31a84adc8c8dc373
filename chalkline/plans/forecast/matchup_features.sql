WITH sides AS (
    SELECT * FROM $team_week_panel JOIN $pregame_form USING (league_id, season, week, team)
)
SELECT
    h.league_id, h.season, h.week, h.team AS home_team, h.opponent AS away_team,
    h.points, h.points_allowed, h.spread, h.vegas_spread,
    h.last_week_bye AS h_last_week_bye, h.avg_fumbles AS h_avg_fumbles, h.avg_interceptions AS h_avg_interceptions,
    h.avg_sacks AS h_avg_sacks, h.ewma_penalty_yards AS h_ewma_penalty_yards, h.ewma_points AS h_ewma_points,
    h.ewma_points_allowed AS h_ewma_points_allowed,
    a.last_week_bye AS a_last_week_bye, a.avg_fumbles AS a_avg_fumbles, a.avg_interceptions AS a_avg_interceptions,
    a.avg_sacks AS a_avg_sacks, a.ewma_penalty_yards AS a_ewma_penalty_yards, a.ewma_points AS a_ewma_points,
    a.ewma_points_allowed AS a_ewma_points_allowed
FROM sides h
LEFT JOIN (SELECT * FROM sides WHERE NOT at_home) a
    ON a.league_id = h.league_id AND a.season = h.season AND a.week = h.week
    AND a.team = h.opponent AND a.opponent = h.team
WHERE h.at_home
