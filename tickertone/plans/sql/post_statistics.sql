SELECT IF(grouping(symbols.symbol) = 1, 'total', 'symbol') AS scope, coalesce(symbols.symbol, '') AS symbol,
       count(DISTINCT symbols.symbol) AS symbol_count, count(post_id) AS post_count,
       coalesce(avg(coalesce(like_count, 0)) FILTER (post_id IS NOT NULL), 0) AS avg_likes,
       coalesce(avg(coalesce(retweet_count, 0)) FILTER (post_id IS NOT NULL), 0) AS avg_retweets,
       coalesce(list_sort(list(DISTINCT coalesce(lang, 'unknown')) FILTER (post_id IS NOT NULL)), []) AS languages
FROM (SELECT symbol FROM posts UNION SELECT symbol FROM watchlist) AS symbols
LEFT JOIN posts ON posts.symbol = symbols.symbol
GROUP BY ROLLUP (symbols.symbol)
