WITH boxed AS (
    SELECT
        league_id, at_home, spread,
        quantile_cont(spread, 0.25) OVER w AS q1,
        quantile_cont(spread, 0.5) OVER w AS median,
        quantile_cont(spread, 0.75) OVER w AS q3,
        spread < q1 - 1.5 * (q3 - q1) OR spread > q3 + 1.5 * (q3 - q1) AS outlying
    FROM $archive_rows
    WHERE spread IS NOT NULL
    WINDOW w AS (PARTITION BY league_id, at_home)
)
SELECT
    league_id, at_home,
    count(*) AS games, q1, median, q3,
    min(spread) FILTER (NOT outlying) AS whisker_low,
    max(spread) FILTER (NOT outlying) AS whisker_high,
    count(*) FILTER (outlying) AS outliers
FROM boxed
GROUP BY league_id, at_home, q1, median, q3
