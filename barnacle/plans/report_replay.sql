WITH {{triaged}},
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(timezone('UTC', landed_at))), max(timezone('UTC', landed_at)), INTERVAL 1 MONTH)) AS month_start
    FROM triaged
),
current_docs AS (
    SELECT month_start, doc_id, symbol, status, row_number() OVER (
        PARTITION BY month_start, symbol ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM months JOIN triaged ON timezone('UTC', landed_at) < month_start + INTERVAL 1 MONTH
    WHERE status IN ('ok', 'empty')
),
used AS (
    SELECT * FROM current_docs WHERE rn = 1 AND status = 'ok' AND symbol IN (SELECT symbol FROM listings)
),
series_docs AS (
    SELECT doc_id, fetched_at, symbol, series_object AS series FROM triaged WHERE doc_id IN (SELECT doc_id FROM used)
),
{{cells}},
{{typed}},
facts AS (
    SELECT used.month_start, bars.*, coalesce(s.sector, 'Unknown') AS sector
    FROM used JOIN bars USING (doc_id) LEFT JOIN sector_map s ON s.symbol = bars.symbol
)
SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month, sector,
    count(DISTINCT symbol) AS num_companies,
    {{mean(daily_change_pct,2,3)}} AS avg_daily_return_pct,
    {{mean(close,4,2)}} AS avg_close_price
FROM facts GROUP BY month_start, sector ORDER BY month_start, sector
