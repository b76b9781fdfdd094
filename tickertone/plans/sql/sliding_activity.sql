-- uses: annotated_posts
WITH members AS (
    SELECT DISTINCT symbol, post_id, CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS score,
           date_trunc('minute', created_time) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end
    FROM annotated_posts
    WHERE created_time IS NOT NULL
)
SELECT symbol, window_end, count(*) AS tweet_count, avg(score) AS avg_sentiment FROM members GROUP BY ALL
