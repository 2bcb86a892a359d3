WITH {{triaged}},
series_docs AS (
    SELECT doc_id, fetched_at, symbol, json_extract(body, '$."Time Series (Daily)"') AS series
    FROM triaged WHERE status = 'ok' AND symbol IN (SELECT symbol FROM listings)
),
{{cells}},
{{typed}}
SELECT symbol, date, count(DISTINCT (open, high, low, close, volume)) AS versions,
    (array_agg(close ORDER BY fetched_at, doc_id))[1] AS first_close,
    (array_agg(close ORDER BY fetched_at DESC, doc_id DESC))[1] AS last_close
FROM bars GROUP BY symbol, date HAVING count(DISTINCT (open, high, low, close, volume)) > 1
ORDER BY symbol, date
