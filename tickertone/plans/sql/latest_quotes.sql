-- uses: current_bars
WITH live AS (
    SELECT symbol, 'quote' AS source, c AS price, IF(isfinite(h), h, NULL) AS high, IF(isfinite(l), l, NULL) AS low,
           IF(isfinite(o), o, NULL) AS open, IF(isfinite(pc), pc, NULL) AS previous_close, t AS epoch_seconds
    FROM quotes
    WHERE isfinite(c)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY polled_at DESC) = 1
), last_bars AS (
    SELECT symbol, 'bar', close, high, low, open,
           IF(row_number() OVER days = 1, close, lag(close) OVER days), epoch(trade_date)::BIGINT
    FROM current_bars
    WHERE symbol NOT IN (SELECT symbol FROM live)
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY lead(trade_date) OVER days IS NULL
)
SELECT *, price - previous_close AS daily_change FROM (FROM live UNION ALL FROM last_bars)
