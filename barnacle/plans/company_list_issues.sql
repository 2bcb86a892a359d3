WITH doc_symbols AS (
    SELECT DISTINCT regexp_replace(regexp_extract(file_path, '[^/]*$', 0), '_raw\.json$', '') AS symbol FROM quote_documents
)
SELECT position, symbol, 'null_name' AS issue FROM listings WHERE company_name IS NULL
UNION ALL SELECT position, symbol, 'untrimmed_name' FROM listings
    WHERE company_name <> regexp_replace(company_name, '^\s+|\s+$', '', 'g')
UNION ALL SELECT position, symbol, 'no_sector' FROM listings WHERE symbol NOT IN (SELECT symbol FROM sector_map)
UNION ALL SELECT position, symbol, 'no_documents' FROM listings WHERE symbol NOT IN (SELECT symbol FROM doc_symbols)
