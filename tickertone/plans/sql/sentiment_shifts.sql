-- uses: sliding_activity
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_end) AS place
    FROM sliding_activity
    WHERE tweet_count >= 5
), baselines (symbol, place, baseline) AS (
    SELECT symbol, place, 0::DOUBLE FROM busy WHERE place = 1
    UNION ALL
    SELECT symbol, place + 1, IF(round(abs(avg_sentiment - baseline), 9) >= 0.3, avg_sentiment, baseline)
    FROM baselines
    JOIN busy USING (symbol, place)
)
SELECT symbol, window_end AS event_time, tweet_count, avg_sentiment AS current_sentiment,
       baseline AS baseline_sentiment, avg_sentiment - baseline AS impact_score
FROM busy
JOIN baselines USING (symbol, place)
WHERE round(abs(avg_sentiment - baseline), 9) >= 0.3
