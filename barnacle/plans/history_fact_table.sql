WITH {{history}},
dim_company AS (
    SELECT CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS symbol_id, symbol FROM listings
),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_id, d FROM (SELECT DISTINCT date AS d FROM history)
)
SELECT dd.date_id, dc.symbol_id, h.open, h.high, h.low, h.close, h.volume, h.daily_change, h.daily_change_pct, h.daily_range
FROM history h JOIN dim_date dd ON dd.d = h.date JOIN dim_company dc ON dc.symbol = h.symbol
