-- Naive Bayes on raw counts: a term's share of all occurrences within a label, each count raised by 1.
-- uses: stratified_split, raw_terms
WITH training AS (
    SELECT label, md5(text) AS digest
    FROM stratified_split
    JOIN labelled_corpus USING (row_id)
    WHERE split = 'train'
), counts AS (
    SELECT label, term, sum(occurrences) AS occurrences FROM training JOIN raw_terms USING (digest) GROUP BY ALL
), kept AS (
    SELECT term FROM counts GROUP BY term ORDER BY sum(occurrences) DESC, term LIMIT 50000
), smoothed AS (
    SELECT label, term, 1 + coalesce(occurrences, 0) AS n
    FROM (SELECT term, unnest((SELECT list(DISTINCT label) FROM training)) AS label FROM kept)
    LEFT JOIN counts USING (label, term)
), priors AS (
    SELECT label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior FROM training GROUP BY label
)
SELECT label, term, ln(n / sum(n) OVER (PARTITION BY label)) AS log_prob, log_prior
FROM smoothed
JOIN priors USING (label)
