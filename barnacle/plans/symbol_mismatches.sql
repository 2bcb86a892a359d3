WITH {{triaged}},
meta AS (
    SELECT doc_id, symbol, fetched_at, json_extract_string(object_body, '$."Meta Data"."2. Symbol"') AS meta_symbol
    FROM triaged WHERE status IN ('ok', 'empty')
)
SELECT doc_id, symbol, meta_symbol, fetched_at FROM meta WHERE meta_symbol IS NOT NULL AND meta_symbol <> symbol
