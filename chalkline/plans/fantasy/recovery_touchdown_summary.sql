WITH teams AS (
    SELECT sum(fumbles_recovered_td) FILTER (NOT isnan(fumbles_recovered_td)) AS x
    FROM player_stats
    GROUP BY league_id, team
)
SELECT
    'recovered' AS stat, count(x) AS n, count(*) - count(x) AS missing, avg(x) AS mean, stddev_samp(x) AS deviation,
    min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum
FROM teams
