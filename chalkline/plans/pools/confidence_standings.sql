WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_id) AS picks
    FROM (SELECT DISTINCT sheet_id, game_id, confidence FROM pool_picks)
    LEFT JOIN (SELECT *, true AS correct FROM $correct_picks) USING (sheet_id, game_id)
), graded AS (
    SELECT
        sheet_id, picks,
        coalesce(sum(confidence) FILTER (correct AND confidence BETWEEN 1 AND picks), 0)::BIGINT AS points,
        list(confidence ORDER BY confidence) IS NOT DISTINCT FROM generate_series(1, picks) AS well_ranked
    FROM lines
    GROUP BY sheet_id, picks
    HAVING count(confidence) > 0
)
SELECT
    pool_id, league_id, week, entrant_id, sheet_id, picks, points, well_ranked,
    rank() OVER (PARTITION BY pool_id, league_id, week ORDER BY points DESC)::INT AS place
FROM $counted_sheets JOIN graded USING (sheet_id)
