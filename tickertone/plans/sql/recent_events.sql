-- uses: market_events
SELECT * FROM market_events QUALIFY event_time >= max(event_time) OVER () - INTERVAL 24 HOURS
