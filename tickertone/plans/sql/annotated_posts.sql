-- Every row of posts with its time, its cleaned text and its label.
SELECT posts.*, labels.sentiment,
       IF(regexp_full_match(created_at,
                            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
          TRY_CAST(created_at AS TIMESTAMPTZ), NULL) AS created_time,
       text.regexp_replace('(https?://|www\.)[^\s\v\x85\p{Z}]+', ' ', 'g')
           .regexp_replace('@\w+', ' ', 'g')
           .regexp_replace('#(\w)', '\1', 'g')
           .regexp_replace('[^A-Za-z0-9$]+', ' ', 'g')
           .trim().lower() AS clean_text
FROM posts
LEFT JOIN (SELECT DISTINCT * FROM post_labels) AS labels USING (symbol, post_id)
