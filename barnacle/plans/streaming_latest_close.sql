WITH {{history}}
SELECT symbol, date AS latest_date, close, source_doc_id FROM history h
WHERE date = (SELECT max(date) FROM history x WHERE x.symbol = h.symbol)
