-- The stat lines that can be drafted, with their tier points and 0 for every missing stat.
SELECT
    stat_id, league_id, team, player, pos,
    CASE WHEN player = 'TOTAL' THEN coalesce(tier_points, 0) ELSE 0 END AS tier_points,
    coalesce(COLUMNS(s.* EXCLUDE (stat_id, league_id, team, player, pos)), 0)
FROM $stat_lines s LEFT JOIN $defense_tier_points USING (league_id, team)
WHERE pos IN ('QB', 'RB', 'WR', 'TE', 'K', 'DEFENSE')
