WITH {{star}},
moves AS (SELECT full_date AS date, symbol, daily_change_pct FROM facts WHERE daily_change_pct IS NOT NULL),
ranked AS (
    SELECT date, 'gainer' AS side, symbol, daily_change_pct,
        CAST(rank() OVER (PARTITION BY date ORDER BY daily_change_pct DESC) AS INTEGER) AS mover_rank FROM moves
    UNION ALL
    SELECT date, 'loser' AS side, symbol, daily_change_pct,
        CAST(rank() OVER (PARTITION BY date ORDER BY daily_change_pct ASC) AS INTEGER) AS mover_rank FROM moves
)
SELECT * FROM ranked WHERE mover_rank <= 3 ORDER BY date, side, mover_rank, symbol
