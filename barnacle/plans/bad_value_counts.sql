WITH {{triaged}},
series_docs AS (SELECT doc_id, fetched_at, symbol, series_object AS series FROM triaged WHERE status = 'ok'),
{{cells}},
leaves AS (
    SELECT symbol, 'open' AS field, open_text AS t FROM cells
    UNION ALL SELECT symbol, 'high', high_text FROM cells
    UNION ALL SELECT symbol, 'low', low_text FROM cells
    UNION ALL SELECT symbol, 'close', close_text FROM cells
    UNION ALL SELECT symbol, 'volume', volume_text FROM cells
),
flagged AS (
    SELECT symbol, field, t, coalesce(regexp_matches(t, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'), false) AS numeric FROM leaves
),
counted AS (
    SELECT symbol, field,
        count(*) FILTER (WHERE t IS NULL) AS missing,
        count(*) FILTER (WHERE t IS NOT NULL AND NOT numeric) AS unparseable,
        count(*) FILTER (WHERE field = 'volume' AND numeric
            AND try_cast(trim(t) AS DOUBLE) <> floor(try_cast(trim(t) AS DOUBLE))) AS fractional
    FROM flagged GROUP BY symbol, field
)
SELECT * FROM counted WHERE missing > 0 OR unparseable > 0 OR fractional > 0 ORDER BY symbol, field
