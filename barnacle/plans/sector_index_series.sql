WITH {{star}}
SELECT sector, full_date AS date, count(*) AS members, {{mean(daily_change_pct,2,3)}} AS index_pct
FROM facts WHERE daily_change_pct IS NOT NULL GROUP BY sector, full_date ORDER BY sector, date
