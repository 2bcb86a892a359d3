WITH {{star}}
SELECT day_of_week, count(*) AS bars, {{mean(daily_change_pct,2,3)}} AS avg_daily_return_pct
FROM facts GROUP BY day_of_week ORDER BY day_of_week
