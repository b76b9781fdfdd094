WITH texts AS (
    SELECT row_id,
           lower(text).regexp_replace('(http|www)[^\s\v\x85\p{Z}]+', '', 'g')
                      .regexp_replace('[@#][\p{L}\p{N}_]+', '', 'g')
                      .regexp_replace('[^a-z\s\v\x85\p{Z}]', '', 'g')
                      .regexp_split_to_array('[^a-z]+') AS pieces
    FROM labelled_corpus
), stems AS (
    SELECT row_id, place, coalesce(stem, word) AS stem
    FROM (SELECT row_id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place FROM texts)
    LEFT JOIN lexicon USING (word)
    WHERE length(word) >= 3 AND stop_word IS NOT TRUE
)
SELECT row_id, coalesce(string_agg(stem, ' ' ORDER BY place), '') AS clean_text, count(stem)::INT AS token_count
FROM texts
LEFT JOIN stems USING (row_id)
GROUP BY row_id
