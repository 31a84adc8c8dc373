-- The archive without repeats, with null for NaN and with each row's spread.
SELECT DISTINCT
    * REPLACE (
        if(isnan(vegas_spread), NULL, vegas_spread) AS vegas_spread,
        if(isnan(vegas_total), NULL, vegas_total) AS vegas_total,
        if(isnan(sacks), NULL, sacks) AS sacks
    ),
    points - points_allowed AS spread
FROM team_games
