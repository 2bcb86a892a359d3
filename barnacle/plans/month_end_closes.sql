WITH {{star}}
SELECT symbol, full_date AS date, close FROM facts WHERE is_month_end = 1 ORDER BY date, symbol
