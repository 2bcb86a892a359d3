WITH {{star}}
SELECT symbol, year, quarter, count(*) AS bars,
    {{mean(daily_change_pct,2,3)}} AS avg_daily_return_pct, {{mean(close,4,2)}} AS avg_close
FROM facts GROUP BY symbol, year, quarter ORDER BY symbol, year, quarter
