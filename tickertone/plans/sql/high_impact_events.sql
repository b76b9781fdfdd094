-- uses: market_events
SELECT symbol, event_type, event_time, impact_score FROM market_events WHERE round(abs(impact_score), 9) > 0.5
