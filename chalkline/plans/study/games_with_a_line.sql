SELECT league_id, season, spread, spread > 0 AS win, 0 - vegas_spread AS expected
FROM $archive_rows
WHERE spread IS NOT NULL AND vegas_spread IS NOT NULL
