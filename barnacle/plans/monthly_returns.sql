WITH {{star}}
SELECT symbol, year, month,
    {{mean(daily_change_pct,2,3)}} AS avg_daily_return_pct,
    {{mean(close,4,2)}} AS avg_close
FROM facts GROUP BY symbol, year, month ORDER BY symbol, year, month
