SELECT doc_id, regexp_replace(regexp_extract(any_value(file_path), '[^/]*$', 0), '_raw\.json$', '') AS symbol,
    count(*) AS copies
FROM quote_documents GROUP BY doc_id HAVING count(*) > 1 ORDER BY doc_id
