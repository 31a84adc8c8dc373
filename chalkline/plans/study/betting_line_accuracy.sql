SELECT
    season,
    count(*) AS games,
    sqrt(avg(pow(spread - expected, 2))) AS rmse,
    count(*) FILTER (win AND expected > 0) AS true_wins,
    count(*) FILTER (NOT win AND expected > 0) AS false_wins,
    count(*) FILTER (win AND expected <= 0) AS missed_wins,
    count(*) FILTER (NOT win AND expected <= 0) AS true_non_wins
FROM $games_with_a_line
GROUP BY season
