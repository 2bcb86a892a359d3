WITH {{star}}
SELECT year, month, count(*) AS rows FROM facts GROUP BY year, month ORDER BY year, month
