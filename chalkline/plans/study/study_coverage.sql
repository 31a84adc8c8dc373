SELECT league_id, season, count(*) AS team_weeks, count(a.spread) AS played, count(s.spread) AS studied
FROM $archive_rows a LEFT JOIN $study_features s USING (league_id, season, week, team)
GROUP BY league_id, season
