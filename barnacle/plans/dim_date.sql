WITH {{star}}
SELECT * FROM dim_date
