-- uses: bayes_text_scores
SELECT post_id, symbol, collected_at, sentiment,
       CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS score
FROM posts
JOIN bayes_text_scores AS scores ON scores.text = coalesce(posts.text, '')
