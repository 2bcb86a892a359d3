WITH {{star}}
SELECT symbol, company_name,
    {{mean(daily_range,2,2)}} AS avg_daily_range,
    {{mean(abs(daily_change_pct),2,2)}} AS avg_abs_change_pct,
    max(daily_range) AS max_single_day_range
FROM facts GROUP BY symbol_id, symbol, company_name
ORDER BY avg_abs_change_pct DESC NULLS LAST, symbol
