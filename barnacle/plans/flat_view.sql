WITH {{star}}
SELECT full_date AS date, symbol, company_name, sector, year, month, quarter, day_of_week,
    open, high, low, close, volume, daily_change, daily_change_pct, daily_range
FROM facts ORDER BY date, symbol
