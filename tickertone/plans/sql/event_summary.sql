-- uses: market_events
SELECT CASE WHEN event_type IS NOT NULL THEN 'type' WHEN symbol IS NOT NULL THEN 'symbol' ELSE 'total' END AS scope,
       coalesce(event_type, symbol, '') AS group_name, count(*) AS event_count,
       count(DISTINCT symbol) AS symbol_count, count(*) FILTER (recent) AS last_hour_count
FROM (SELECT *, event_time >= max(event_time) OVER () - INTERVAL 1 HOUR AS recent FROM market_events)
GROUP BY GROUPING SETS ((), (event_type), (symbol))
