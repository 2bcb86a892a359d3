SELECT DISTINCT doc_id, file_path, fetched_at, landed_at, http_status, body FROM quote_documents
