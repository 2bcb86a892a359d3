WITH {{triaged}},
accepted AS (
    SELECT *, timezone('UTC', landed_at) <= (SELECT date_trunc('day', max(timezone('UTC', fetched_at))) FROM triaged) AS early
    FROM triaged WHERE status IN ('ok', 'empty') AND symbol IN (SELECT symbol FROM listings)
),
replaced AS (
    SELECT symbol, arg_max(doc_id, (fetched_at, doc_id)) FILTER (early) AS old_doc_id,
        arg_max(doc_id, (fetched_at, doc_id)) AS new_doc_id
    FROM accepted GROUP BY symbol HAVING old_doc_id IS DISTINCT FROM new_doc_id
),
series_docs AS (
    SELECT doc_id, fetched_at, symbol, series_object AS series FROM triaged
    WHERE status = 'ok' AND doc_id IN (SELECT unnest([old_doc_id, new_doc_id]) FROM replaced)
),
{{cells}},
{{typed}},
compared AS (
    SELECT symbol, date, count(*) FILTER (doc_id = old_doc_id) AS old_bars, count(*) FILTER (doc_id = new_doc_id) AS new_bars,
        count(DISTINCT (open, high, low, close, volume)) AS versions
    FROM bars JOIN replaced USING (symbol) GROUP BY symbol, date
)
SELECT symbol, old_doc_id, new_doc_id,
    count(*) FILTER (old_bars = 0 AND new_bars > 0) AS bars_added,
    count(*) FILTER (new_bars = 0 AND old_bars > 0) AS bars_removed,
    count(*) FILTER (old_bars > 0 AND new_bars > 0 AND versions > 1) AS bars_changed
FROM replaced LEFT JOIN compared USING (symbol) GROUP BY symbol, old_doc_id, new_doc_id ORDER BY symbol
