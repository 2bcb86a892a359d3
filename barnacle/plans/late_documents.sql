WITH {{triaged}},
pairs AS (
    SELECT a.doc_id, a.symbol, a.fetched_at, a.landed_at, b.doc_id AS newer_doc_id,
        row_number() OVER (PARTITION BY a.doc_id ORDER BY b.fetched_at DESC, b.doc_id DESC) AS rn
    FROM triaged a JOIN triaged b
      ON b.symbol = a.symbol AND b.fetched_at > a.fetched_at AND b.landed_at < a.landed_at
)
SELECT doc_id, symbol, fetched_at, landed_at, newer_doc_id FROM pairs WHERE rn = 1 ORDER BY doc_id
