SELECT * FROM pool_sheets
QUALIFY row_number() OVER (
    PARTITION BY pool_id, league_id, week, entrant_id ORDER BY submitted_at DESC, sheet_id DESC
) = 1
