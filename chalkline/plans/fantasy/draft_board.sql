SELECT
    *,
    CASE WHEN fantasy_points IS NOT NULL THEN (row_number() OVER w)::INT END AS place,
    fantasy_points - lead(fantasy_points) OVER w AS delta,
    fantasy_points - lead(fantasy_points, 10) OVER w AS delta10,
    max(fantasy_points) OVER w - fantasy_points AS below_best
FROM $reconcile_roster
WINDOW w AS (
    PARTITION BY league_id, pos ORDER BY fantasy_points DESC NULLS LAST, stat_id NULLS LAST, roster_id NULLS LAST
)
