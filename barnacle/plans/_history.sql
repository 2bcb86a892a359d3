{{triaged}},
series_docs AS (
    SELECT doc_id, fetched_at, symbol, json_extract(body, '$."Time Series (Daily)"') AS series
    FROM triaged
    WHERE status = 'ok' AND symbol IN (SELECT symbol FROM listings)
),
{{cells}},
{{typed}},
history AS (
    SELECT symbol, date, open, high, low, close, volume, daily_change, daily_change_pct, daily_range,
        doc_id AS source_doc_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, doc_id DESC) AS rn
        FROM bars
    ) WHERE rn = 1
)
