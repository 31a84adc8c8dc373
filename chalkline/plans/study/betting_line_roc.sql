WITH counted AS (
    SELECT expected AS threshold, count(*) FILTER (win) AS hits, count(*) FILTER (NOT win) AS misses
    FROM $games_with_a_line
    GROUP BY expected
)
SELECT
    row_number() OVER w AS point_no,
    threshold,
    (sum(hits) OVER w)::BIGINT AS true_positives,
    (sum(misses) OVER w)::BIGINT AS false_positives,
    true_positives / nullif(sum(hits) OVER (), 0) AS tpr,
    false_positives / nullif(sum(misses) OVER (), 0) AS fpr
FROM counted
WINDOW w AS (ORDER BY threshold DESC)
