WITH {{star}}
SELECT symbol, {{mean(daily_change_pct,2,3)}} AS avg_daily_return_pct FROM facts GROUP BY symbol ORDER BY symbol
