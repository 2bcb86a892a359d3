WITH {{history}},
prev AS (
    SELECT symbol, date, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close, open FROM history
),
gaps AS (
    SELECT *, CASE WHEN prev_close <> 0 THEN round_even(((open - prev_close) / prev_close * 100) * 100, 0) / 100 + 0.0 END AS gap_pct
    FROM prev
)
SELECT * FROM gaps WHERE gap_pct IS NOT NULL AND abs(gap_pct) >= 5
