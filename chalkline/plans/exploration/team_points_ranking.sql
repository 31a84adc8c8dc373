WITH boxed AS (
    SELECT
        league_id, team, points,
        quantile_cont(points, 0.25) OVER w AS q1,
        quantile_cont(points, 0.5) OVER w AS median,
        quantile_cont(points, 0.75) OVER w AS q3,
        points < q1 - 1.5 * (q3 - q1) OR points > q3 + 1.5 * (q3 - q1) AS outlying
    FROM $archive_rows
    WHERE points IS NOT NULL AND season = 2014
    WINDOW w AS (PARTITION BY league_id, team)
)
SELECT
    league_id, team,
    row_number() OVER (PARTITION BY league_id ORDER BY median, team)::INT AS place,
    count(*) AS games, q1, median, q3,
    min(points) FILTER (NOT outlying) AS whisker_low,
    max(points) FILTER (NOT outlying) AS whisker_high,
    count(*) FILTER (outlying) AS outliers
FROM boxed
GROUP BY league_id, team, q1, median, q3
