-- uses: annotated_posts, search_keywords
WITH last_fetches AS (
    SELECT * EXCLUDE (symbol), lower(text) AS lower_text
    FROM annotated_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC, symbol) = 1
), matches AS (
    SELECT symbol, post_id, created_time, text, lang, like_count, retweet_count, reply_count, quote_count,
           list(keyword ORDER BY place) AS keywords_matched
    FROM last_fetches
    JOIN search_keywords ON keyword <> '' AND contains(lower_text, lower(keyword))
    WHERE created_time >= '2018-01-01'
    GROUP BY ALL
)
SELECT * FROM matches
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY created_time DESC, post_id DESC) <= 1000
