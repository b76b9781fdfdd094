-- uses: current_bars
SELECT IF(grouping(symbol) = 1, 'total', 'symbol') AS scope, coalesce(symbol, '') AS symbol,
       count(*) AS bar_count, count(DISTINCT symbol) AS symbol_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       avg(close) AS avg_close, min(close) AS min_close, max(close) AS max_close, stddev_samp(close) AS std_close,
       avg(volume) AS avg_volume, min(volume) AS min_volume, max(volume) AS max_volume,
       stddev_samp(volume) AS std_volume
FROM current_bars
GROUP BY ROLLUP (current_bars.symbol)
