WITH tallied AS (
    SELECT
        *,
        count(*) FILTER (spread > 0) OVER so_far AS wins,
        count(*) FILTER (spread < 0) OVER so_far AS losses,
        count(*) FILTER (spread = 0) OVER so_far AS draws,
        lag(spread) OVER so_far AS previous_spread
    FROM $archive_rows
    WINDOW so_far AS (PARTITION BY league_id, team, season ORDER BY week)
)
SELECT
    league_id, season, week, team, spread,
    points / nullif(points + points_allowed, 0) AS points_share,
    CASE sign(spread) WHEN 1 THEN 'W' WHEN -1 THEN 'L' WHEN 0 THEN 'T' END AS outcome,
    wins || '-' || losses || '-' || draws AS season_record,
    (wins + draws / 2) / nullif(wins + losses + draws, 0) AS win_pct,
    week <> 1 AND previous_spread IS NULL AS last_week_bye
FROM tallied
