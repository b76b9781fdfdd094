-- uses: annotated_posts, bayes_text_scores, feature_table
WITH rates AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTES, created_time) AS bucket_start,
           avg((scores.sentiment = 'positive')::INT) AS positive, avg((scores.sentiment = 'negative')::INT) AS negative
    FROM annotated_posts
    JOIN bayes_text_scores AS scores USING (text)
    WHERE clean_text <> ''
    GROUP BY ALL
)
SELECT feature_table.* REPLACE (positive - negative AS avg_sentiment, positive AS pos_rate, negative AS neg_rate)
FROM feature_table
JOIN rates USING (symbol, bucket_start)
