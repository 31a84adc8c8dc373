WITH games AS (
    SELECT
        *,
        h_avg_fumbles + h_ewma_penalty_yards + h_ewma_points + h_ewma_points_allowed
            + a_avg_fumbles + a_ewma_penalty_yards + a_ewma_points + a_ewma_points_allowed IS NOT NULL AS usable
    FROM $matchup_features
)
SELECT
    league_id, season, week,
    count(*) - count(away_team) AS byes,
    count(away_team) FILTER (spread IS NOT NULL AND usable) AS training_games,
    count(away_team) FILTER (spread IS NOT NULL AND NOT usable) AS played_skipped,
    count(away_team) FILTER (spread IS NULL AND usable) AS forecast_games,
    count(away_team) FILTER (spread IS NULL AND NOT usable) AS upcoming_skipped
FROM games
GROUP BY league_id, season, week
