entry_keys AS (
    SELECT doc_id, fetched_at, symbol, series, unnest(json_keys(series)) AS date_key FROM series_docs
),
cells AS (
    SELECT doc_id, fetched_at, symbol, date_key,
        json_extract_string(e, '$."1. open"') AS open_text,
        json_extract_string(e, '$."2. high"') AS high_text,
        json_extract_string(e, '$."3. low"') AS low_text,
        json_extract_string(e, '$."4. close"') AS close_text,
        json_extract_string(e, '$."5. volume"') AS volume_text
    FROM (SELECT *, json_extract(series, '$."' || date_key || '"') AS e FROM entry_keys)
)
