{{bars}},
dim_company AS (
    SELECT CAST(row_number() OVER (ORDER BY l.position) AS INTEGER) AS symbol_id,
        l.symbol, l.company_name, coalesce(s.sector, 'Unknown') AS sector
    FROM listings l LEFT JOIN sector_map s ON s.symbol = l.symbol
),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_id, d AS full_date,
        CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
        CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
        dayname(d) AS day_of_week, CAST(d = last_day(d) AS INTEGER) AS is_month_end
    FROM (SELECT DISTINCT date AS d FROM bars)
),
fact AS (
    SELECT dd.date_id, dc.symbol_id, b.open, b.high, b.low, b.close, b.volume,
        b.daily_change, b.daily_change_pct, b.daily_range
    FROM bars b JOIN dim_date dd ON dd.full_date = b.date JOIN dim_company dc ON dc.symbol = b.symbol
),
facts AS (
    SELECT f.*, c.symbol, c.company_name, c.sector, d.full_date, d.year, d.month, d.day,
        d.quarter, d.day_of_week, d.is_month_end
    FROM fact f JOIN dim_company c USING (symbol_id) JOIN dim_date d USING (date_id)
)
