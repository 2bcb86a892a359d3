WITH {{history}}
SELECT symbol, CAST(year(date) AS INTEGER) AS year, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
    (array_agg(open ORDER BY date))[1] AS first_open, (array_agg(close ORDER BY date DESC))[1] AS last_close,
    max(high) AS year_high, min(low) AS year_low, CAST(sum(volume) AS BIGINT) AS total_volume
FROM history GROUP BY symbol, year(date)
