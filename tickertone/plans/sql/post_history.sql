WITH dumps AS (
    SELECT file_path, modified_at, IF(json_valid(content), content, '{}')::JSON -> 'tweets' AS by_symbol
    FROM raw_files
    WHERE regexp_matches(file_path, '(^|/)tweets_raw_[^/]*$')
), lists AS (
    SELECT file_path, modified_at, unnest(json_keys(by_symbol)) AS symbol, unnest(by_symbol -> '$.*') AS posts
    FROM dumps
), entries AS (
    SELECT file_path, modified_at, symbol, unnest(posts -> '$[*]') AS post,
           generate_subscripts(posts -> '$[*]', 1) AS entry_no
    FROM lists
), identified AS (
    SELECT *, TRY_CAST(regexp_extract(post ->> 'id', '^[0-9]+$') AS BIGINT) AS post_id FROM entries
)
SELECT post_id, symbol, post ->> 'text' AS text, post ->> 'created_at' AS created_at, post ->> 'lang' AS lang,
       TRY_CAST(post ->> 'like_count' AS BIGINT) AS like_count,
       TRY_CAST(post ->> 'retweet_count' AS BIGINT) AS retweet_count,
       TRY_CAST(post ->> 'reply_count' AS BIGINT) AS reply_count,
       TRY_CAST(post ->> 'quote_count' AS BIGINT) AS quote_count,
       modified_at AS collected_at, file_path
FROM identified
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, post_id ORDER BY modified_at DESC, file_path DESC, entry_no DESC) = 1
