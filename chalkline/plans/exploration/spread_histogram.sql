WITH spreads AS (
    SELECT spread FROM $archive_rows WHERE spread IS NOT NULL
), ranges AS (
    SELECT
        min(spread) - (min(spread) = max(spread))::INT / 2 AS low,
        max(spread) + (min(spread) = max(spread))::INT / 2 AS high
    FROM spreads
    HAVING count(*) > 0
), counted AS (
    SELECT least(floor((spread - low) * 60 / (high - low)) + 1, 60) AS bin, count(*) AS n
    FROM spreads, ranges
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(generate_series(1, 60))::INT AS bin FROM ranges
)
SELECT
    bin,
    low + (bin - 1) * (high - low) / 60 AS bin_low,
    low + bin * (high - low) / 60 AS bin_high,
    coalesce(n, 0) AS games
FROM bins LEFT JOIN counted USING (bin)
