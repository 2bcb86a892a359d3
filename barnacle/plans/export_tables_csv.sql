WITH {{star}}
SELECT 'dim_company' AS table_name, 'symbol_id,symbol,company_name,sector' AS header, count(*) AS row_count FROM dim_company
UNION ALL SELECT 'dim_date', 'date_id,full_date,year,month,day,quarter,day_of_week,is_month_end', count(*) FROM dim_date
UNION ALL SELECT 'fact_stock_prices', 'date_id,symbol_id,open,high,low,close,volume,daily_change,daily_change_pct,daily_range', count(*) FROM fact
