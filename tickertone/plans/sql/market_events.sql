-- uses: post_spikes, sentiment_shifts, price_moves
SELECT symbol, 'tweet_spike' AS event_type, event_time, impact_score, tweet_count, 0::DOUBLE AS price_change
FROM post_spikes
UNION ALL
SELECT symbol, 'sentiment_change', event_time, impact_score, 0, 0 FROM sentiment_shifts
UNION ALL
SELECT symbol, 'price_movement', event_time, impact_score, 0, impact_score FROM price_moves
