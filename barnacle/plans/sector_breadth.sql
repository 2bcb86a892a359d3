WITH {{star}}
SELECT sector, full_date AS date,
    count(*) FILTER (WHERE daily_change > 0) AS advancers,
    count(*) FILTER (WHERE daily_change < 0) AS decliners,
    count(*) FILTER (WHERE daily_change = 0) AS unchanged
FROM facts GROUP BY sector, full_date ORDER BY sector, date
