-- All stat lines with null for NaN. Team totals are defenses and get their players' recovery touchdowns.
WITH clean AS (
    SELECT
        stat_id, league_id, team, player, pos,
        list_filter([COLUMNS(* EXCLUDE (stat_id, league_id, team, player, pos))], lambda x: NOT isnan(x))[1]
    FROM player_stats
)
SELECT * REPLACE (
    CASE WHEN player = 'TOTAL' THEN 'DEFENSE' ELSE pos END AS pos,
    CASE WHEN player = 'TOTAL' AND fumbles_recovered_td IS NULL
        THEN sum(fumbles_recovered_td) OVER (PARTITION BY league_id, team)
        ELSE fumbles_recovered_td
    END AS fumbles_recovered_td
)
FROM clean
