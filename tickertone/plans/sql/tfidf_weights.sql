-- uses: content_terms, vocabulary
WITH unscaled AS (
    SELECT *, occurrences * (ln((1 + (SELECT count(text) FROM labelled_corpus)) / (1 + doc_count)) + 1) AS w
    FROM content_terms
    JOIN vocabulary USING (term)
)
SELECT row_id, term, occurrences, w / sqrt(sum(w * w) OVER (PARTITION BY row_id)) AS weight FROM unscaled
