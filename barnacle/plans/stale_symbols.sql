WITH {{star}}
SELECT symbol, max(full_date) AS last_date,
    CAST(date_diff('day', max(full_date), (SELECT max(full_date) FROM dim_date)) AS INTEGER) AS days_behind
FROM facts GROUP BY symbol
HAVING max(full_date) < (SELECT max(full_date) FROM dim_date)
ORDER BY symbol
