WITH {{triaged}}
SELECT doc_id, symbol, fetched_at,
    json_extract_string(object_body, '$."Meta Data"."2. Symbol"') AS meta_symbol,
    json_extract_string(object_body, '$."Meta Data"."3. Last Refreshed"') AS last_refreshed,
    json_extract_string(object_body, '$."Meta Data"."4. Output Size"') AS output_size,
    json_extract_string(object_body, '$."Meta Data"."5. Time Zone"') AS time_zone,
    CAST(coalesce(len(json_keys(series_object)), 0) AS INTEGER) AS bar_count,
    list_min(json_keys(series_object)) AS first_key,
    list_max(json_keys(series_object)) AS last_key
FROM triaged WHERE status IN ('ok', 'empty')
