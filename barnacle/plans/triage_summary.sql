WITH {{triaged}}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, status, count(DISTINCT doc_id) AS documents
FROM triaged GROUP BY ALL ORDER BY landed_date, status
