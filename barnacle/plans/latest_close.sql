WITH {{star}}
SELECT symbol, company_name, full_date AS latest_date, close AS latest_close
FROM facts WHERE full_date = (SELECT max(full_date) FROM dim_date)
ORDER BY latest_close DESC NULLS LAST, symbol
