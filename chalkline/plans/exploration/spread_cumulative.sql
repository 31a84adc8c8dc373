WITH spreads AS (
    SELECT spread FROM $archive_rows WHERE spread IS NOT NULL
), ranges AS (
    SELECT
        min(spread) - (min(spread) = max(spread))::INT / 2 AS low,
        max(spread) + (min(spread) = max(spread))::INT / 2 AS high
    FROM spreads
    HAVING count(*) > 0
), counted AS (
    SELECT least(floor((spread - low) * 100 / (high - low)) + 1, 100) AS bin, count(*) AS n
    FROM spreads, ranges
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(generate_series(1, 100))::INT AS bin FROM ranges
)
SELECT
    bin,
    low + bin * (high - low) / 100 AS bin_high,
    (sum(coalesce(n, 0)) OVER (ORDER BY bin))::BIGINT AS games_so_far,
    games_so_far / sum(n) OVER () AS share
FROM bins LEFT JOIN counted USING (bin)
