WITH totals AS (
    SELECT league_id, team, sum(sacks) AS sacks
    FROM $archive_rows
    WHERE season = 2014 AND category = 'regular'
    GROUP BY league_id, team
)
SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY sacks NULLS LAST, team)::INT AS place FROM totals
