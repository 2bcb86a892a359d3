WITH {{triaged}},
fetches AS (
    SELECT symbol, status,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY symbol ORDER BY fetched_at, doc_id) AS gap
    FROM triaged
)
SELECT symbol, count(*) AS fetches, median(gap) / 3600000000.0 AS median_gap_hours,
    count(*) FILTER (status NOT IN ('ok', 'empty')) / count(*) AS failed_share
FROM fetches GROUP BY symbol
