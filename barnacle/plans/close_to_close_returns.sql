WITH {{history}},
prev AS (
    SELECT symbol, date, close,
        lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
        lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
    FROM history
)
SELECT symbol, date, prev_date, prev_close,
    CASE WHEN prev_close <> 0 THEN round_even(((close - prev_close) / prev_close * 100) * 100, 0) / 100 + 0.0 END AS return_pct
FROM prev
