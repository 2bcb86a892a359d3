WITH {{triaged}}
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, status, count(DISTINCT doc_id) AS documents
FROM triaged GROUP BY ALL
