SELECT feature, floor(round(x, 6))::BIGINT AS value_bin, spread, count(*) AS games
FROM (
    UNPIVOT (SELECT spread, COLUMNS('^[to]_')::DOUBLE FROM $study_features)
    ON COLUMNS('^[to]_') INTO NAME feature VALUE x
)
GROUP BY ALL
