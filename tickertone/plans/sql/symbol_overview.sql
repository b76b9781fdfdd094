-- uses: feature_table
SELECT symbol, count(*) AS bucket_count, min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket,
       avg(avg_sentiment) AS mean_sentiment, min(close) AS min_close, max(close) AS max_close,
       stddev_samp(close) AS std_close
FROM feature_table
GROUP BY symbol
