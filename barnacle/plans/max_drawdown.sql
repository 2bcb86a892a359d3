WITH {{history}},
closes AS (
    SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
    FROM history WHERE close IS NOT NULL
),
dd AS (SELECT *, CASE WHEN peak <> 0 THEN (peak - close) / peak * 100 END AS drawdown FROM closes),
worst AS (
    SELECT symbol, max(drawdown) AS m FROM dd GROUP BY symbol
),
trough AS (
    SELECT d.symbol, w.m, min(d.date) AS trough_date FROM dd d JOIN worst w ON w.symbol = d.symbol AND d.drawdown = w.m GROUP BY d.symbol, w.m
)
SELECT t.symbol, t.m + 0.0 AS max_drawdown_pct,
    (SELECT min(d.date) FROM dd d WHERE d.symbol = t.symbol AND d.peak = (SELECT peak FROM dd x WHERE x.symbol = t.symbol AND x.date = t.trough_date)) AS peak_date,
    t.trough_date
FROM trough t
