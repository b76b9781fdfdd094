SELECT symbol, trade_date,
       IF(isfinite(open), open, NULL) AS open,
       IF(isfinite(high), high, NULL) AS high,
       IF(isfinite(low), low, NULL) AS low,
       IF(isfinite(close), close, NULL) AS close,
       IF(isfinite(volume), volume, NULL) AS volume
FROM daily_bars
QUALIFY load_id = max(load_id) OVER (PARTITION BY symbol, trade_date)
