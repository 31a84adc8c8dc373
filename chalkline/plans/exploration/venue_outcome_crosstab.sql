SELECT
    league_id, at_home,
    count(*) FILTER (spread > 0) AS wins,
    count(*) FILTER (spread < 0) AS losses,
    count(*) FILTER (spread = 0) AS "ties"
FROM $archive_rows
WHERE spread IS NOT NULL
GROUP BY league_id, at_home
