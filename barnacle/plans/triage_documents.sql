WITH {{triaged}}
SELECT doc_id, symbol, fetched_at, landed_at, status FROM triaged
