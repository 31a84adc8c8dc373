WITH labelled AS (
    SELECT
        *,
        CASE
            WHEN lag(week) OVER w IS NULL THEN 'none'
            WHEN lag(opponent) OVER w IS NULL THEN 'bye'
            WHEN lag(spread) OVER w IS NULL THEN 'unscored'
            ELSE 'played'
        END AS previous
    FROM $archive_rows
    WINDOW w AS (PARTITION BY league_id, team, season ORDER BY week)
)
SELECT season, previous, at_home, count(*) AS games, count(*) FILTER (spread > 0) AS wins, avg(spread) AS mean_spread
FROM labelled
WHERE spread IS NOT NULL
GROUP BY season, previous, at_home
