WITH stacked AS (
    SELECT
        unnest(range(8)) AS slot,
        unnest([points, points_allowed, vegas_spread, vegas_total, interceptions, sacks, fumbles, penalty_yards]) AS x
    FROM $archive_rows
), stats AS (
    SELECT
        unnest(range(8)) AS slot,
        unnest([
            'points', 'points_allowed', 'vegas_spread', 'vegas_total',
            'interceptions', 'sacks', 'fumbles', 'penalty_yards'
        ]) AS stat
)
SELECT
    stat, count(x) AS n, count(stacked.slot) - count(x) AS missing, avg(x) AS mean, stddev_samp(x) AS deviation,
    min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum
FROM stats LEFT JOIN stacked ON stacked.slot = stats.slot
GROUP BY stat
