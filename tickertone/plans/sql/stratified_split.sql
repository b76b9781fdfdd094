WITH ranked AS (
    SELECT row_id, CASE target WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral' ELSE 'positive' END AS label,
           row_number() OVER (PARTITION BY target ORDER BY md5('42:' || row_id)) AS place,
           4 * count(*) OVER (PARTITION BY target) // 5 AS training_rows
    FROM labelled_corpus
    WHERE text IS NOT NULL AND target IN (0, 2, 4)
)
SELECT row_id, label, IF(place <= training_rows, 'train', 'test') AS split,
       IF(place <= training_rows, (place - 1) % 5 + 1, NULL)::INT AS fold
FROM ranked
