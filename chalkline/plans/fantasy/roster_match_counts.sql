SELECT
    league_id,
    count(*) AS total_rows,
    count(stat_id) AS scored,
    count(stat_id) FILTER (roster_team IS NOT NULL) AS scored_with_team,
    count(*) - count(roster_id) AS stats_only,
    count(*) - count(stat_id) AS roster_only
FROM $name_matches
GROUP BY league_id
