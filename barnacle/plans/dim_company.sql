WITH {{star}}
SELECT * FROM dim_company
