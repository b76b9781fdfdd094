-- uses: cleaned_posts, current_bars
WITH buckets AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTES, created_time) AS bucket_start,
           avg(IF(sentiment = 'positive', 1, 0)) AS pos_rate,
           avg(IF(sentiment = 'negative', 1, 0)) AS neg_rate,
           count(*) AS tweet_volume
    FROM cleaned_posts
    GROUP BY ALL
)
SELECT buckets.symbol, bucket_start, pos_rate - neg_rate AS avg_sentiment, pos_rate, neg_rate, tweet_volume,
       open, high, low, close, volume
FROM buckets
LEFT JOIN current_bars ON current_bars.symbol = buckets.symbol AND trade_date = bucket_start::DATE
