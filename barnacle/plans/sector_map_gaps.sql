WITH norm AS (
    SELECT *, lower(regexp_replace(sector, '^\s+|\s+$', '', 'g')) AS n FROM sector_map
)
SELECT symbol, sector, 'unlisted' AS issue FROM sector_map WHERE symbol NOT IN (SELECT symbol FROM listings)
UNION ALL
SELECT symbol, sector, 'variant_spelling' FROM norm
WHERE n IN (SELECT n FROM norm GROUP BY n HAVING count(DISTINCT sector) > 1)
