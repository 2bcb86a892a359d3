WITH {{history}},
ranked AS (
    SELECT symbol, date, volume, CAST(rank() OVER (PARTITION BY symbol ORDER BY volume DESC) AS INTEGER) AS volume_rank
    FROM history WHERE volume IS NOT NULL
)
SELECT * FROM ranked WHERE volume_rank <= 5
