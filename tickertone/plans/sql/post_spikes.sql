-- uses: sliding_activity
SELECT symbol, window_end AS event_time, tweet_count, avg_sentiment, least(tweet_count / 50, 1) AS volume_factor,
       avg_sentiment * volume_factor AS impact_score
FROM sliding_activity
WHERE tweet_count >= 10
