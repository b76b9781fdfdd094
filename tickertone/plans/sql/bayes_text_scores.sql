-- The model's verdict on every distinct post text, null text counting as empty.
-- uses: raw_terms, bayes_model
WITH evidence AS (
    SELECT digest, label, sum(occurrences * idf * log_prob) / sqrt(sum(pow(occurrences * idf, 2))) AS log_likelihood
    FROM raw_terms
    JOIN bayes_model USING (term)
    GROUP BY ALL
), texts AS (
    SELECT text, md5(text) AS digest, unnest((SELECT list(DISTINCT label) FROM bayes_model)) AS label
    FROM (SELECT DISTINCT coalesce(text, '') AS text FROM posts)
), scores AS (
    SELECT text, label, log_prior + coalesce(log_likelihood, 0) AS score,
           exp(score - max(score) OVER (PARTITION BY digest)) AS odds
    FROM texts
    JOIN (SELECT DISTINCT label, log_prior FROM bayes_model) USING (label)
    LEFT JOIN evidence USING (digest, label)
)
SELECT text, first(label ORDER BY score DESC, label) AS sentiment,
       sum(odds) FILTER (label = 'negative') / sum(odds) AS prob_neg,
       sum(odds) FILTER (label = 'neutral') / sum(odds) AS prob_neu,
       sum(odds) FILTER (label = 'positive') / sum(odds) AS prob_pos
FROM scores
GROUP BY text
