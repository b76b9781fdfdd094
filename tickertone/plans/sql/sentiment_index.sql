-- uses: posted_days
WITH calendar AS (
    SELECT symbol, count(close) = 0 AS stands_in,
           unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
    FROM posted_days
    GROUP BY symbol
)
SELECT symbol, trade_date AS index_date,
       coalesce(avg_sentiment, 0) AS avg_sentiment, coalesce(tweet_volume, 0) AS tweet_volume,
       100 * product(1 + 0.005 * coalesce(avg_sentiment, 0)) OVER (PARTITION BY symbol ORDER BY trade_date)
           AS index_value,
       stands_in
FROM calendar
LEFT JOIN posted_days USING (symbol, trade_date)
