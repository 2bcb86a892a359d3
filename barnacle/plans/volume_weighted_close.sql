WITH {{history}},
sums AS (
    SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
        sum(CAST(round(close * 10000) AS HUGEINT) * volume) AS num, sum(volume) AS vol
    FROM history WHERE close IS NOT NULL AND volume IS NOT NULL GROUP BY ALL
)
SELECT symbol, year, month, CAST(vol AS BIGINT) AS volume,
    CAST(sign(num) * ((2 * abs(num) + vol) // (2 * vol)) AS DOUBLE) / 10000 + 0.0 AS vwap
FROM sums WHERE vol > 0
