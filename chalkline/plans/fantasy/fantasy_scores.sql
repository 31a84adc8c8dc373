SELECT
    stat_id, league_id, team, player, pos, tier_points,
    CASE WHEN pos = 'DEFENSE' THEN
        defense_sck + 2 * (interceptions_int + defense_f) + tier_points
        + 6 * (interceptions_td + fumbles_recovered_td + kick_returns_td + punt_returns_td)
    ELSE
        trunc(passing_yds / 25) + trunc(rushing_yds / 10) + trunc(receiving_yds / 10)
        + 4 * passing_td + 6 * (rushing_td + receiving_td + fumbles_recovered_td)
        + 2 * (two_pt - passing_int - fumbles_lost)
        + kicking_extra_pt + 3 * kicking_fg_lt50_m + 5 * kicking_fg_ge50_m
    END AS fantasy_points
FROM $draftable_lines
