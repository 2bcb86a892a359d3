WITH {{star}},
monthly AS (
    SELECT symbol, year, month, {{mean(daily_change_pct,2,3)}} AS avg_daily_return_pct
    FROM facts GROUP BY symbol, year, month
)
SELECT year, month, symbol, avg_daily_return_pct FROM monthly m
WHERE avg_daily_return_pct = (SELECT max(avg_daily_return_pct) FROM monthly x WHERE x.year = m.year AND x.month = m.month)
ORDER BY year, month, symbol
