-- uses: feature_table
SELECT symbol, bucket_start::DATE AS trade_date,
       avg(avg_sentiment) AS avg_sentiment, avg(pos_rate) AS pos_rate, avg(neg_rate) AS neg_rate,
       sum(tweet_volume)::BIGINT AS tweet_volume, open, high, low, close, volume
FROM feature_table
GROUP BY ALL
