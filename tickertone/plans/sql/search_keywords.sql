SELECT symbol, unnest(phrases) AS keyword, generate_subscripts(phrases, 1) AS place
FROM (SELECT symbol, coalesce(keywords, ['$' || symbol, symbol || ' stock']) AS phrases FROM watchlist)
