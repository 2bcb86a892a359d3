WITH {{star}}
SELECT 'bars' AS table_name, count(*) AS row_count FROM bars
UNION ALL SELECT 'dim_company', count(*) FROM dim_company
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_stock_prices', count(*) FROM fact
UNION ALL SELECT 'flat_view', count(*) FROM facts
