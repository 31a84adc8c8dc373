WITH marked AS (
    SELECT DISTINCT sheet_id, game_id, coalesce(home_mark, '') <> '' AS home, coalesce(away_mark, '') <> '' AS away
    FROM pool_picks
)
SELECT
    sheet_id, game_id,
    CASE WHEN home <> away THEN 'valid' WHEN home THEN 'both' ELSE 'unfilled' END AS status,
    CASE WHEN home > away THEN 'home' WHEN away > home THEN 'away' END AS picked_side
FROM marked
