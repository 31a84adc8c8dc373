WITH final_games AS (
    SELECT league_id, week, max(game_id) AS game_id FROM season_schedule GROUP BY league_id, week
), graded AS (
    SELECT
        pool_id, s.league_id, s.week, entrant_id, sheet_id,
        (SELECT count(*) FROM $correct_picks c WHERE c.sheet_id = s.sheet_id) AS correct,
        CASE WHEN regexp_full_match(tiebreaker, ' *[0-9]{1,9} *') THEN tiebreaker::INT END AS guess,
        abs(guess - home_points - away_points) AS guess_error
    FROM $counted_sheets s
    LEFT JOIN final_games USING (league_id, week)
    LEFT JOIN $current_results USING (game_id)
)
SELECT
    *,
    rank() OVER (PARTITION BY pool_id, league_id, week ORDER BY correct DESC, guess_error NULLS LAST)::INT AS place
FROM graded
