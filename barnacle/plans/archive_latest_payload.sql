WITH {{triaged}}
SELECT symbol, doc_id, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM triaged WHERE status IN ('ok', 'empty')
) WHERE rn = 1
