-- uses: stratified_split, raw_terms
WITH training AS (
    SELECT row_id, label, md5(text) AS digest
    FROM stratified_split
    JOIN labelled_corpus USING (row_id)
    WHERE split = 'train'
), counts AS (
    SELECT * FROM training JOIN raw_terms USING (digest)
), kept AS (
    SELECT term, ln((1 + (SELECT count(*) FROM training)) / (1 + count(*))) + 1 AS idf
    FROM counts
    GROUP BY term
    ORDER BY sum(occurrences) DESC, term
    LIMIT 50000
), weights AS (
    SELECT label, term, occurrences * idf / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY row_id)) AS weight
    FROM counts
    JOIN kept USING (term)
), smoothed AS (
    SELECT label, term, idf, 1 + coalesce(sum(weight), 0) AS w
    FROM (SELECT *, unnest((SELECT list(DISTINCT label) FROM training)) AS label FROM kept)
    LEFT JOIN weights USING (label, term)
    GROUP BY ALL
), priors AS (
    SELECT label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior FROM training GROUP BY label
)
SELECT label, term, idf, ln(w / sum(w) OVER (PARTITION BY label)) AS log_prob, log_prior
FROM smoothed
JOIN priors USING (label)
