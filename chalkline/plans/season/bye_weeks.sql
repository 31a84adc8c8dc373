WITH playing AS (
    SELECT league_id, unnest([home_team, away_team]) AS team, week FROM season_schedule
)
SELECT league_id, team, week AS bye_week, row_number() OVER (PARTITION BY league_id, team ORDER BY week)::INT AS bye_no
FROM (SELECT DISTINCT league_id, team FROM playing)
JOIN (SELECT DISTINCT league_id, week FROM playing) USING (league_id)
ANTI JOIN playing USING (league_id, team, week)
