WITH players AS (
    SELECT
        *,
        (
            SELECT min(b.place) FROM $draft_board b
            WHERE b.league_id = p.league_id AND b.pos = p.pos AND b.place > p.place
                AND coalesce(b.bye_week <> p.bye_week, true)
        ) AS backup_place
    FROM $draft_board p
    WHERE place IS NOT NULL
)
SELECT
    p.league_id, p.pos, p.place, p.player, p.bye_week,
    p.backup_place, b.player AS backup_player, b.bye_week AS backup_bye_week,
    p.fantasy_points - b.fantasy_points AS points_drop
FROM players p
LEFT JOIN $draft_board b ON b.league_id = p.league_id AND b.pos = p.pos AND b.place = p.backup_place
