WITH drawn AS (
    SELECT row_id, (target // 4)::INT AS label, text
    FROM labelled_corpus
    WHERE target IN (0, 4)
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY md5('42:' || row_id))
        <= least(50000, sum(label) OVER (), sum(1 - label) OVER ())
)
SELECT *, row_number() OVER (ORDER BY md5('42:' || row_id)) AS sample_no FROM drawn
