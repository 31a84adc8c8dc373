SELECT
    stat_id, league_id, team, passing_td, receiving_td, rushing_td, fumbles_recovered_td,
    punt_returns_td, interceptions_td, kick_returns_td
FROM $stat_lines
WHERE player = 'TOTAL'
