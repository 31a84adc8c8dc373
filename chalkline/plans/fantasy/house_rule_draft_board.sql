WITH players AS (
    SELECT sets.rule_set, reconciled.* REPLACE (scores.fantasy_points AS fantasy_points)
    FROM $reconcile_roster AS reconciled
    CROSS JOIN (SELECT DISTINCT rule_set FROM scoring_rules) AS sets
    LEFT JOIN $house_rule_scores AS scores ON scores.rule_set = sets.rule_set AND scores.stat_id = reconciled.stat_id
)
SELECT *,
    CASE WHEN fantasy_points IS NOT NULL THEN row_number() OVER board END::INT AS place,
    fantasy_points - lead(fantasy_points) OVER board AS delta,
    fantasy_points - lead(fantasy_points, 10) OVER board AS delta10,
    first_value(fantasy_points) OVER board - fantasy_points AS below_best
FROM players
WINDOW board AS (
    PARTITION BY rule_set, league_id, pos
    ORDER BY fantasy_points DESC NULLS LAST, stat_id NULLS LAST, roster_id NULLS LAST
)
