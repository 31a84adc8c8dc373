SELECT
    stat_id, league_id, team, player, pos, tier_points,
    (passing_yds % 25 + 25) % 25 + (rushing_yds % 10 + 10) % 10 + (receiving_yds % 10 + 10) % 10
        + 4 * passing_td + 12 * fumbles_recovered_td
        + 6 * (rushing_td + receiving_td + interceptions_td + kick_returns_td + punt_returns_td)
        + 2 * (two_pt + interceptions_int + defense_f - passing_int - fumbles_lost)
        + kicking_extra_pt + defense_sck + 3 * (kicking_fg_lt50_m + kicking_fg_ge50_m) + tier_points AS fantasy_points
FROM $draftable_lines
