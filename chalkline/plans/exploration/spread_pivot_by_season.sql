SELECT
    league_id, week, team,
    avg(spread) FILTER (season = 2008) AS season_2008,
    avg(spread) FILTER (season = 2009) AS season_2009,
    avg(spread) FILTER (season = 2010) AS season_2010,
    avg(spread) FILTER (season = 2011) AS season_2011,
    avg(spread) FILTER (season = 2012) AS season_2012,
    avg(spread) FILTER (season = 2013) AS season_2013,
    avg(spread) FILTER (season = 2014) AS season_2014
FROM $archive_rows
WHERE spread IS NOT NULL AND season BETWEEN 2008 AND 2014
GROUP BY league_id, week, team
