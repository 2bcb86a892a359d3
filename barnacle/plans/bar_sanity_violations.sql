WITH {{bars}}
SELECT symbol, date, 'low_above_high' AS rule FROM bars WHERE low > high
UNION ALL SELECT symbol, date, 'open_outside_range' FROM bars WHERE open < low OR open > high
UNION ALL SELECT symbol, date, 'close_outside_range' FROM bars WHERE close < low OR close > high
UNION ALL SELECT symbol, date, 'nonpositive_price' FROM bars WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT symbol, date, 'negative_volume' FROM bars WHERE volume < 0
