WITH amounts AS (
    UNPIVOT $draftable_lines
    ON COLUMNS(* EXCLUDE (stat_id, league_id, team, player, pos, tier_points)) INTO NAME stat VALUE amount
), earned AS (
    SELECT rule_set, stat_id, sum(points * trunc(amount / per_units)) AS total
    FROM amounts JOIN scoring_rules USING (stat)
    WHERE per_units >= 1 AND applies_to IN ('all', CASE WHEN pos = 'DEFENSE' THEN 'defense' ELSE 'player' END)
    GROUP BY rule_set, stat_id
)
SELECT rule_set, stat_id, league_id, player, pos, coalesce(total, 0) AS fantasy_points
FROM (SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM scoring_rules)) AS rule_set FROM $draftable_lines)
LEFT JOIN earned USING (rule_set, stat_id)
