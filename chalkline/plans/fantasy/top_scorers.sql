SELECT
    league_id, pos,
    row_number() OVER (PARTITION BY league_id, pos ORDER BY fantasy_points DESC, stat_id)::INT AS place,
    stat_id, player, team, fantasy_points
FROM $fantasy_scores
QUALIFY place <= 10
