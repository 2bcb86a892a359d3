WITH {{star}}
SELECT symbol, full_date AS latest_date, close AS latest_close FROM facts f
WHERE full_date = (SELECT max(full_date) FROM facts x WHERE x.symbol = f.symbol)
ORDER BY symbol
