WITH {{star}}
SELECT sector, year, count(DISTINCT symbol) AS companies, CAST(sum(volume) AS BIGINT) AS total_volume
FROM facts GROUP BY sector, year
