WITH {{triaged}},
series_docs AS (SELECT doc_id, fetched_at, symbol, series_object AS series FROM triaged WHERE status = 'ok'),
{{cells}}
SELECT doc_id, symbol, fetched_at, date_key, open_text, high_text, low_text, close_text, volume_text FROM cells
