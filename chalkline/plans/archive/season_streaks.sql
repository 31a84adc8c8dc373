WITH so_far AS (
    SELECT
        *,
        list(sign(spread)::INT) FILTER (spread IS NOT NULL)
            OVER (PARTITION BY league_id, team, season ORDER BY week) AS results
    FROM $archive_rows
)
SELECT
    league_id, season, week, team,
    list_reduce(
        list_concat([0], results), lambda run, result: CASE WHEN run * result > 0 THEN run + result ELSE result END
    ) AS streak
FROM so_far
