WITH {{star}}
SELECT * FROM fact
