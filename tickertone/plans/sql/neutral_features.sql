-- uses: current_bars
SELECT symbol, trade_date::TIMESTAMPTZ AS bucket_start, 0::DOUBLE AS avg_sentiment, 0::DOUBLE AS pos_rate,
       0::DOUBLE AS neg_rate, 0::BIGINT AS tweet_volume, open, high, low, close, volume
FROM current_bars
