-- uses: current_bars, posted_days
SELECT symbol, trade_date,
       coalesce(avg_sentiment, 0) AS avg_sentiment, coalesce(pos_rate, 0) AS pos_rate,
       coalesce(neg_rate, 0) AS neg_rate, coalesce(tweet_volume, 0) AS tweet_volume,
       bars.open, bars.high, bars.low, bars.close, bars.volume
FROM current_bars AS bars
LEFT JOIN posted_days USING (symbol, trade_date)
WHERE bars.close IS NOT NULL
