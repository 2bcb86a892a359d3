raw_typed AS (
    SELECT doc_id, fetched_at, symbol, CAST(date_key AS DATE) AS date,
        CASE WHEN regexp_matches(open_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN CAST(trim(open_text) AS DOUBLE) END AS open,
        CASE WHEN regexp_matches(high_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN CAST(trim(high_text) AS DOUBLE) END AS high,
        CASE WHEN regexp_matches(low_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN CAST(trim(low_text) AS DOUBLE) END AS low,
        CASE WHEN regexp_matches(close_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN CAST(trim(close_text) AS DOUBLE) END AS close,
        CASE WHEN regexp_matches(volume_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN CAST(CAST(trim(volume_text) AS DOUBLE) AS BIGINT) END AS volume
    FROM cells
),
with_change AS (
    SELECT *, round_even((close - open) * 100, 0) / 100 + 0.0 AS daily_change FROM raw_typed
),
bars AS (
    SELECT doc_id, fetched_at, date, open, high, low, close, volume, symbol, daily_change,
        CASE WHEN open <> 0 THEN round_even((daily_change / open * 100) * 100, 0) / 100 + 0.0 END AS daily_change_pct,
        round_even((high - low) * 100, 0) / 100 + 0.0 AS daily_range
    FROM with_change
)
