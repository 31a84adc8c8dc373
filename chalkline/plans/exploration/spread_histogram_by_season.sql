WITH spreads AS (
    SELECT season, spread FROM $archive_rows WHERE spread IS NOT NULL
), ranges AS (
    SELECT
        season, min(spread) - (min(spread) = max(spread))::INT / 2 AS low,
        max(spread) + (min(spread) = max(spread))::INT / 2 AS high
    FROM spreads
    GROUP BY season
), counted AS (
    SELECT season, least(floor((spread - low) * 25 / (high - low)) + 1, 25) AS bin, count(*) AS n
    FROM spreads JOIN ranges USING (season)
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(generate_series(1, 25))::INT AS bin FROM ranges
)
SELECT
    season, bin,
    low + (bin - 1) * (high - low) / 25 AS bin_low,
    low + bin * (high - low) / 25 AS bin_high,
    coalesce(n, 0) AS games
FROM bins LEFT JOIN counted USING (season, bin)
