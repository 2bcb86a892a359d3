{{triaged}},
current_doc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, doc_id DESC) AS rn
        FROM triaged WHERE status IN ('ok', 'empty')
    ) WHERE rn = 1
),
series_docs AS (
    SELECT doc_id, fetched_at, symbol, json_extract(body, '$."Time Series (Daily)"') AS series
    FROM current_doc
    WHERE status = 'ok' AND symbol IN (SELECT symbol FROM listings)
)
