WITH moved AS (
    SELECT
        league_id, stat_id, roster_id, player,
        CASE WHEN listed_pos[:2] IN ('WR', 'RB') THEN listed_pos[:2] ELSE listed_pos END AS pos,
        CASE WHEN player = 'Defense' THEN prior_team ELSE roster_team END AS team,
        prior_team, fantasy_points
    FROM $name_matches
)
SELECT
    *,
    (
        SELECT min(list_rank) FROM top_lists l
        WHERE list_year = 2015 AND l.league_id = m.league_id AND l.player = m.player AND l.team = m.team
    ) AS list_rank,
    (SELECT min(bye_week) FROM $bye_weeks b WHERE b.league_id = m.league_id AND b.team = m.team) AS bye_week
FROM moved m
WHERE team IS NOT NULL AND pos IN ('QB', 'RB', 'WR', 'TE', 'K', 'DEFENSE')
