WITH {{star}}
SELECT strftime(full_date, '%Y-%m-%d 00:00:00') AS date, symbol, company_name, sector, year, month, quarter, day_of_week,
    open, high, low, close, volume, daily_change, daily_change_pct, daily_range
FROM facts ORDER BY full_date, symbol
