WITH {{history}},
closes AS (SELECT symbol, date, close FROM history WHERE close IS NOT NULL),
firsts AS (SELECT symbol, min(date) AS first_date FROM closes GROUP BY symbol),
prior AS (
    SELECT c.symbol, c.date, c.close,
        (SELECT max(p.close) FROM closes p WHERE p.symbol = c.symbol AND p.date BETWEEN c.date - 364 AND c.date - 1) AS prior_high
    FROM closes c JOIN firsts f ON f.symbol = c.symbol
    WHERE f.first_date <= c.date - 365
)
SELECT symbol, date, close, prior_high FROM prior WHERE prior_high IS NOT NULL AND close > prior_high
