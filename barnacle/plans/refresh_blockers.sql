WITH {{used}},
{{cells}}
SELECT DISTINCT * FROM (
    SELECT 'bad_date_key' AS kind, symbol, date_key, CAST(NULL AS VARCHAR) AS value FROM cells
        WHERE NOT regexp_matches(date_key, '^\d{4}-\d{2}-\d{2}$') OR try_cast(date_key AS DATE) IS NULL
    UNION ALL
    SELECT 'repeated_date_key', symbol, date_key, NULL FROM cells GROUP BY doc_id, symbol, date_key HAVING count(*) > 1
    UNION ALL
    SELECT 'fractional_volume', symbol, date_key, volume_text FROM cells
        WHERE regexp_matches(volume_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
          AND try_cast(trim(volume_text) AS DOUBLE) <> floor(try_cast(trim(volume_text) AS DOUBLE))
    UNION ALL
    SELECT 'duplicate_listing', symbol, NULL, NULL FROM listings GROUP BY symbol HAVING count(*) > 1
    UNION ALL
    SELECT 'no_bars', NULL, NULL, NULL WHERE (SELECT count(*) FROM cells) = 0
)
