WITH {{history}},
weekly AS (
    SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS week_start, arg_max(close, date) AS last_close
    FROM history WHERE close IS NOT NULL GROUP BY ALL
),
prev AS (
    SELECT *, lag(last_close) OVER (PARTITION BY symbol ORDER BY week_start) AS prev_close FROM weekly
)
SELECT symbol, week_start, last_close, prev_close,
    CASE WHEN prev_close <> 0 THEN round_even(((last_close - prev_close) / prev_close * 100) * 100, 0) / 100 + 0.0 END AS return_pct
FROM prev
