-- How often each word and word pair occurs in each distinct text of the corpus and the posts.
WITH texts AS (
    SELECT md5(text) AS digest, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tokens
    FROM (SELECT text FROM labelled_corpus UNION SELECT text FROM posts)
), words AS (
    SELECT digest, unnest(tokens) AS word, unnest(tokens[2:]) AS next_word FROM texts
)
SELECT digest, term, count(*) AS occurrences
FROM (SELECT digest, unnest([word, word || ' ' || next_word]) AS term FROM words)
WHERE term IS NOT NULL
GROUP BY ALL
