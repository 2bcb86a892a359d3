WITH {{star}}
SELECT sector, year, month, count(DISTINCT symbol) AS num_companies,
    {{mean(daily_change_pct,2,3)}} AS avg_daily_return_pct
FROM facts GROUP BY sector, year, month ORDER BY sector, year, month
