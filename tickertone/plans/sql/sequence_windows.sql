-- uses: trading_days, next_day_labels
SELECT symbol, trade_date, split,
       list([trading_days.close, volume, avg_sentiment]) OVER earlier AS history,
       avg_sentiment AS current_sentiment, up AS label
FROM trading_days
JOIN next_day_labels USING (symbol, trade_date)
WHERE split IS NOT NULL
WINDOW earlier AS (PARTITION BY symbol, split ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 30
