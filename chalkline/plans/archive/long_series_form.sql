-- Values more than 200 rows behind a newer one weigh under 1e-35 of it and are left out.
WITH clean AS (
    SELECT DISTINCT user_id, ts, event_id, CASE WHEN isfinite(value) THEN value END AS x
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT
        *,
        row_number() OVER w AS row_no,
        CASE WHEN count(x) OVER (w ROWS 4 PRECEDING) >= 2 THEN avg(x) OVER (w ROWS 4 PRECEDING) END AS rolling_mean,
        list_reverse(list(x) OVER (w ROWS 200 PRECEDING)) AS recent
    FROM clean
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, x NULLS LAST)
), smoothed AS (
    SELECT
        *,
        CASE WHEN x IS NOT NULL THEN
            list_sum(list_transform(recent, lambda v, k: v * pow(2 / 3, k)))
            / list_sum(list_transform(recent, lambda v, k: (v IS NOT NULL)::INT * pow(2 / 3, k)))
        END AS fresh
    FROM numbered
)
SELECT
    user_id, row_no, event_id, rolling_mean,
    last_value(fresh IGNORE NULLS) OVER w AS ewma,
    last_value(fresh IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ewma
FROM smoothed
WINDOW w AS (PARTITION BY user_id ORDER BY row_no)
