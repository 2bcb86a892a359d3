WITH {{history}},
monthly AS (
    SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
        arg_max(close, date) AS last_close
    FROM history WHERE close IS NOT NULL GROUP BY ALL
),
prev AS (
    SELECT *, lag(last_close) OVER (PARTITION BY symbol ORDER BY year, month) AS prev_close FROM monthly
)
SELECT symbol, year, month, last_close, prev_close,
    CASE WHEN prev_close <> 0 THEN round_even(((last_close - prev_close) / prev_close * 100) * 100, 0) / 100 + 0.0 END AS return_pct
FROM prev
