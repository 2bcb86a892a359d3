WITH {{star}}
SELECT 'dim_company' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS unresolved_keys FROM dim_company
UNION ALL SELECT 'dim_date', count(*), 0 FROM dim_date
UNION ALL SELECT 'fact_stock_prices', count(*), 0 FROM fact
