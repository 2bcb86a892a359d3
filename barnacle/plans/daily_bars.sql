WITH {{bars}}
SELECT date, open, high, low, close, volume, symbol, daily_change, daily_change_pct, daily_range FROM bars
