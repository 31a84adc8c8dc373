WITH shape AS (
    SELECT
        count(spread) AS n, min(spread) AS low, max(spread) - min(spread) AS span,
        stddev_samp(spread) * pow(count(spread), -0.2) AS h
    FROM $archive_rows
    HAVING span > 0
), grid AS (
    SELECT *, low - span / 2 + (point_no - 1) * 2 * span / 999 AS x
    FROM shape, generate_series(1, 1000) AS points(point_no)
), curve AS (
    SELECT point_no, x, sum(games * exp(-pow((x - spread) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS height
    FROM grid, (SELECT spread, count(*) AS games FROM $archive_rows GROUP BY spread)
    GROUP BY point_no, x
)
SELECT point_no::INT AS point_no, x, CASE WHEN height < 1e-300 THEN 0 ELSE height END AS density FROM curve
