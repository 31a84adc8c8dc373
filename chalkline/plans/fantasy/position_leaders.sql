SELECT
    league_id, pos, place, player, team, fantasy_points,
    concat_ws(
        chr(9),
        trunc(fantasy_points)::BIGINT,
        coalesce(trunc(delta)::BIGINT::VARCHAR, '--'),
        coalesce(trunc(delta10)::BIGINT::VARCHAR, '--'),
        rpad(team, greatest(length(team), 20)::INT, ' '),
        coalesce(bye_week::VARCHAR, '--'),
        coalesce(list_rank::VARCHAR, '--'),
        player
    ) AS line
FROM $draft_board
WHERE place <= 15
