SELECT
    league_id,
    row_number() OVER (PARTITION BY league_id ORDER BY list_rank NULLS LAST, stat_id, roster_id)::INT AS place,
    stat_id, player, pos, team, fantasy_points, list_rank
FROM $reconcile_roster
WHERE fantasy_points IS NOT NULL
QUALIFY place <= 5
