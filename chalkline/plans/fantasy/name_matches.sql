-- Every pairing of a scored line and a roster line of the same name, and the lines without one.
WITH scored AS (
    SELECT * REPLACE (CASE WHEN player = 'TOTAL' THEN 'Defense' ELSE player END AS player) FROM $fantasy_scores
)
SELECT
    league_id, stat_id, roster_id, player, coalesce(r.pos, s.pos) AS listed_pos,
    r.team AS roster_team, s.team AS prior_team, fantasy_points
FROM scored s FULL JOIN rosters r USING (league_id, player)
