landed AS (
    SELECT DISTINCT doc_id, file_path, fetched_at, landed_at, http_status, body
    FROM quote_documents
),
checked AS (
    SELECT *,
        regexp_replace(regexp_extract(file_path, '[^/]*$', 0), '_raw\.json$', '') AS symbol,
        body IS NOT NULL AND coalesce(json_valid(body), false) AS valid_json
    FROM landed
),
valid AS (
    SELECT *, CASE WHEN valid_json THEN body END AS json_body FROM checked
),
objects AS (
    SELECT *, json_type(json_body) AS top_type,
        CASE WHEN json_type(json_body) = 'OBJECT' THEN json_body END AS object_body
    FROM valid
),
typed AS (
    SELECT *, json_keys(object_body) AS top_keys,
        json_type(object_body, '$."Time Series (Daily)"') AS series_type,
        json_extract(object_body, '$."Time Series (Daily)"') AS series_json
    FROM objects
),
triaged AS (
    SELECT doc_id, symbol, fetched_at, landed_at, body, object_body,
        CASE WHEN series_type = 'OBJECT' THEN series_json END AS series_object,
        CASE
            WHEN (http_status IS NOT NULL AND http_status <> 200) OR body IS NULL THEN 'http_error'
            WHEN coalesce(top_type, '') <> 'OBJECT' THEN 'corrupt'
            WHEN list_contains(top_keys, 'Error Message') THEN 'error'
            WHEN list_contains(top_keys, 'Note') THEN 'rate_limited'
            WHEN coalesce(series_type, '') <> 'OBJECT' THEN 'empty'
            WHEN len(json_keys(CASE WHEN series_type = 'OBJECT' THEN series_json END)) = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM typed
)
