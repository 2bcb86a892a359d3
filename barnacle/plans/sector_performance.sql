WITH {{star}}
SELECT sector, count(DISTINCT symbol) AS num_companies,
    {{mean(daily_change_pct,2,3)}} AS avg_daily_return_pct,
    {{mean(close,4,2)}} AS avg_close_price
FROM facts GROUP BY sector ORDER BY avg_daily_return_pct DESC NULLS LAST, sector
