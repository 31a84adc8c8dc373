SELECT
    pos,
    count(*) AS players,
    count(DISTINCT league_id) AS leagues,
    CASE WHEN pos[:2] IN ('WR', 'RB') THEN pos[:2] WHEN pos IN ('QB', 'TE', 'K', 'DEFENSE') THEN pos END AS fantasy_pos,
    row_number() OVER (ORDER BY count(*) DESC, pos)::INT AS place
FROM rosters
WHERE pos IS NOT NULL
GROUP BY pos
