-- uses: content_terms
WITH counts AS (
    SELECT term, sum(occurrences)::BIGINT AS term_count, count(*) AS doc_count FROM content_terms GROUP BY term
)
SELECT *, row_number() OVER (ORDER BY term_count DESC, term)::INT AS term_rank
FROM counts
WHERE doc_count BETWEEN 2 AND 0.95 * (SELECT count(text) FROM labelled_corpus)
QUALIFY term_rank <= 10000
