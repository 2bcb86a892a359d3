WITH {{star}}
SELECT full_date AS date, symbol, close FROM facts ORDER BY date, symbol
