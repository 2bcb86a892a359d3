WITH {{triaged}},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM triaged
    ) WHERE rn = 1
)
SELECT l.symbol, CASE WHEN t.doc_id IS NULL THEN 'missing' ELSE t.status END AS reason, t.fetched_at AS last_fetched_at
FROM (SELECT DISTINCT symbol FROM listings) l LEFT JOIN latest t ON t.symbol = l.symbol
WHERE t.doc_id IS NULL OR t.status IN ('rate_limited', 'http_error')
ORDER BY l.symbol
