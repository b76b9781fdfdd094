-- uses: annotated_posts, lexicon_text_scores
WITH stacked (source, source_id, label, text) AS (
    SELECT 'corpus', row_id, CASE target WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral' WHEN 4 THEN 'positive' END, text
    FROM labelled_corpus
    UNION ALL
    SELECT 'labelled', post_id, sentiment, text FROM annotated_posts
    UNION ALL
    SELECT 'lexicon', post_id, sentiment, text FROM posts JOIN lexicon_text_scores USING (text)
)
SELECT source, source_id, label,
       text.regexp_replace('https?://[a-z!$-_]+', '', 'g')
           .regexp_replace('\$[A-Z]{1,5}', '', 'g')
           .regexp_replace('[\s\v\x85\p{Z}]+', ' ', 'g')
           .regexp_replace('[^\p{L}\p{N}_ !?]', '', 'g')
           .lower().trim() AS clean_text
FROM stacked
WHERE label IN ('negative', 'neutral', 'positive') AND clean_text <> ''
