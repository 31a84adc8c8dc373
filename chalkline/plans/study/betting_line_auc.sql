-- The area follows from the wins' mean ranks (the Mann-Whitney statistic).
WITH ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM $games_with_a_line
    WINDOW w AS (PARTITION BY league_id, season ORDER BY expected)
)
SELECT
    league_id, season,
    count(*) FILTER (win) AS wins,
    count(*) FILTER (NOT win) AS non_wins,
    (sum(mean_rank) FILTER (win) - wins * (wins + 1) / 2) / nullif(wins * non_wins, 0) AS auc
FROM ranked
GROUP BY league_id, season
