WITH {{triaged}}
SELECT doc_id, symbol, status, fetched_at FROM triaged
WHERE symbol NOT IN (SELECT symbol FROM listings) ORDER BY doc_id
