WITH checked AS (
    SELECT
        r.league_id, r.season, r.week, r.team,
        unnest(CASE WHEN m.team IS NULL THEN ['no_mirror'] ELSE [
            CASE WHEN r.points IS DISTINCT FROM m.points_allowed OR r.points_allowed IS DISTINCT FROM m.points
                THEN 'score' END,
            CASE WHEN (r.at_home AND m.at_home) OR (NOT r.at_home AND NOT m.at_home AND r.category <> 'postseason')
                THEN 'venue' END
        ] END) AS problem,
        r.opponent
    FROM $archive_rows r
    LEFT JOIN $archive_rows m
        ON m.league_id = r.league_id AND m.season = r.season AND m.week = r.week
        AND m.team = r.opponent AND m.opponent = r.team
    WHERE r.opponent IS NOT NULL
)
SELECT * FROM checked WHERE problem IS NOT NULL
