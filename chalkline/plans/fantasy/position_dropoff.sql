SELECT league_id, pos, place, if(pos = 'DEFENSE', team, player) AS label, fantasy_points, below_best
FROM $draft_board
WHERE place <= 20
