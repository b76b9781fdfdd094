-- uses: annotated_posts
SELECT post_id, symbol, created_time, clean_text, sentiment
FROM annotated_posts
WHERE created_time IS NOT NULL AND clean_text <> ''
