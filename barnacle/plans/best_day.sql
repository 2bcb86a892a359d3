WITH {{star}}
SELECT f.symbol, f.full_date AS best_day, f.daily_change_pct AS pct_gain
FROM facts f JOIN (
    SELECT symbol_id, max(daily_change_pct) AS m FROM facts GROUP BY symbol_id
) b ON b.symbol_id = f.symbol_id AND f.daily_change_pct = b.m
ORDER BY pct_gain DESC, symbol, best_day
