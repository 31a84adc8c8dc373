WITH overall AS (
    SELECT league_id, team, median(spread) AS typical FROM $archive_rows WHERE spread IS NOT NULL GROUP BY ALL
), chosen AS (
    SELECT league_id, list(team ORDER BY typical DESC, team)[:3] AS best FROM overall GROUP BY league_id
)
SELECT
    league_id, season,
    best[1] AS team_1, median(spread) FILTER (team = best[1]) AS median_1,
    best[2] AS team_2, median(spread) FILTER (team = best[2]) AS median_2,
    best[3] AS team_3, median(spread) FILTER (team = best[3]) AS median_3
FROM $archive_rows JOIN chosen USING (league_id)
WHERE spread IS NOT NULL AND list_contains(best, team)
GROUP BY league_id, season, best
