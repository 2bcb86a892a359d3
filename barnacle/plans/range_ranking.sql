WITH {{star}},
means AS (SELECT symbol, {{mean(daily_range,2,2)}} AS avg_daily_range FROM facts GROUP BY symbol)
SELECT symbol, avg_daily_range,
    CAST(CASE WHEN avg_daily_range IS NULL THEN (SELECT count(avg_daily_range) FROM means) + 1
         ELSE rank() OVER (ORDER BY avg_daily_range DESC NULLS LAST) END AS INTEGER) AS range_rank
FROM means ORDER BY range_rank, symbol
