SELECT DISTINCT symbol, polled_at AS event_time, c AS price, pc AS previous_close, (c - pc) / pc AS impact_score,
       IF(isfinite(v), v, 0) AS volume
FROM quotes
WHERE isfinite(c) AND isfinite(pc) AND pc <> 0 AND round(abs((c - pc) / pc), 9) >= 0.02
