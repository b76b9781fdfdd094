WITH named AS (
    SELECT file_path, content, regexp_extract(file_path, '(?:^|/)(corpus|train)_[^/]*$', 1) AS layout,
           '(?:"(?:[^"]|"")*"?)?[^,\r\n]*' AS field_pattern
    FROM corpus_files
), decoded AS (
    -- Latin-1 gives every byte the character of the same number.
    SELECT *, array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '') AS body
    FROM named WHERE layout = 'corpus'
    UNION ALL
    SELECT *, decode(content) FROM named WHERE layout = 'train'
), split AS (
    SELECT file_path, layout, field_pattern,
           [r FOR r IN regexp_extract_all(body, format('{0}(?:,{0})*', field_pattern)) IF r != ''] AS records
    FROM decoded
), numbered AS (
    SELECT file_path, layout, field_pattern, unnest(records) AS record,
           generate_subscripts(records, 1) - IF(layout = 'train', 1, 0) AS record_no
    FROM split
), parsed AS (
    SELECT *, [IF(f[1] = '"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(record || ',', format('({}),', field_pattern), 1)] AS fields
    FROM numbered
), messages AS (
    SELECT file_path, record_no, fields[6] AS text,
           CASE fields[1] WHEN '0' THEN 'negative' WHEN '2' THEN 'neutral' WHEN '4' THEN 'positive' END AS label
    FROM parsed WHERE layout = 'corpus' AND len(fields) = 6
    UNION ALL
    SELECT file_path, record_no, fields[1], fields[2] FROM parsed WHERE layout = 'train' AND len(fields) = 2
)
SELECT file_path, record_no::INT AS record_no, text, label,
       CASE label WHEN 'negative' THEN 0 WHEN 'positive' THEN 1 END AS binary_label
FROM messages
WHERE record_no > 0 AND text != '' AND label != ''
