-- uses: search_keywords
SELECT symbol, post_id, list(keyword ORDER BY place) AS keywords_matched
FROM (
    SELECT DISTINCT search_keywords.*, post_id
    FROM (SELECT DISTINCT post_id, lower(text) AS text FROM posts)
    JOIN search_keywords ON keyword <> '' AND contains(text, lower(keyword))
)
GROUP BY ALL
