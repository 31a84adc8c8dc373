SELECT
    league_id, team, season,
    count(points_allowed) AS games,
    CASE WHEN games >= 3
        THEN (sum(points_allowed) - min(points_allowed) - max(points_allowed)) / (games - 2)
    END AS trimmed_mean
FROM $archive_rows
GROUP BY league_id, team, season
