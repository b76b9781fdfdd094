-- The lexicon's scores of every distinct post text, null text counting as empty.
WITH texts AS (
    SELECT text, md5(text) AS digest,
           regexp_split_to_array(lower(text), '[\s\v\x85\p{Z}]+')
               .list_transform(lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'))
               .list_filter(lambda piece: piece <> '') AS tokens
    FROM (SELECT DISTINCT coalesce(text, '') AS text FROM posts)
), worths AS (
    SELECT digest,
           IF(isfinite(valence),
              (valence + sign(valence) * coalesce(sum(boost) FILTER (isfinite(boost)) OVER earlier, 0))
                  * IF(bool_or(negator) OVER earlier, -0.74, 1),
              0) AS worth
    FROM (SELECT digest, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts)
    LEFT JOIN lexicon USING (word)
    WINDOW earlier AS (PARTITION BY digest ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), sums AS (
    SELECT digest, sum(worth) AS s, sum(IF(worth > 0, worth + 1, 0)) AS p, sum(IF(worth < 0, 1 - worth, 0)) AS n,
           sum(IF(worth = 0, 1, 0)) AS z
    FROM worths
    GROUP BY digest
)
SELECT text, coalesce(s / sqrt(s * s + 15), 0) AS compound, coalesce(p / (p + n + z), 0) AS positive,
       coalesce(z / (p + n + z), 1) AS neutral, coalesce(n / (p + n + z), 0) AS negative,
       CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END
           AS sentiment
FROM texts
LEFT JOIN sums USING (digest)
