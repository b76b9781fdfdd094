-- uses: bayes_text_scores
SELECT post_id, symbol, scores.* EXCLUDE (text)
FROM posts
JOIN bayes_text_scores AS scores ON scores.text = coalesce(posts.text, '')
