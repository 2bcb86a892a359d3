WITH {{history}},
market AS (SELECT DISTINCT date FROM history),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars FROM history GROUP BY symbol)
SELECT s.symbol, s.first_date, s.last_date, s.bars,
    CAST((SELECT count(*) FROM market m WHERE m.date BETWEEN s.first_date AND s.last_date) - s.bars AS BIGINT) AS missing_days
FROM spans s
