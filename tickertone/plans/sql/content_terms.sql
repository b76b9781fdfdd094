-- How often each word and word pair occurs in each message, without case, accents and stop words.
WITH texts AS (
    SELECT row_id, regexp_extract_all(strip_accents(lower(text)), '[\p{L}\p{N}_]{2,}') AS tokens FROM labelled_corpus
), words AS (
    SELECT row_id, word, lead(word) OVER (PARTITION BY row_id ORDER BY place) AS next_word
    FROM (SELECT row_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts)
    WHERE word NOT IN (SELECT word FROM lexicon WHERE stop_word)
)
SELECT row_id, term, count(*) AS occurrences
FROM (SELECT row_id, unnest([word, word || ' ' || next_word]) AS term FROM words)
WHERE term IS NOT NULL
GROUP BY ALL
