WITH {{bars}},
fetched AS (
    SELECT symbol, max(fetched_at) AS last_fetched_at,
        max(fetched_at) FILTER (WHERE status = 'ok') AS last_ok_fetched_at
    FROM triaged GROUP BY symbol
),
last_bar AS (SELECT symbol, max(date) AS last_bar_date FROM bars GROUP BY symbol)
SELECT l.symbol, f.last_fetched_at, f.last_ok_fetched_at, b.last_bar_date,
    CAST(date_diff('day', b.last_bar_date, (SELECT max(date) FROM bars)) AS INTEGER) AS days_behind
FROM listings l LEFT JOIN fetched f ON f.symbol = l.symbol LEFT JOIN last_bar b ON b.symbol = l.symbol
ORDER BY l.symbol
