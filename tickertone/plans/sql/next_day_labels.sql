-- uses: current_bars
WITH days AS (
    SELECT symbol, trade_date, close, lead(close) OVER in_order AS next_close,
           row_number() OVER in_order AS place, count(*) OVER (PARTITION BY symbol) - 1 AS labelled
    FROM current_bars
    WHERE close IS NOT NULL
    WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_date)
), moves AS (
    SELECT *, (next_close - close) / nullif(close, 0) AS next_return, round(next_return, 9) AS r FROM days
)
SELECT symbol, trade_date, close, next_close, next_return, (next_close > close)::INT AS up,
       (r > 0.015)::INT AS up_1_5, (r > 0.012)::INT AS up_1_2,
       (r > -0.02)::INT + (r > -0.01)::INT + (r > 0.01)::INT + (r > 0.02)::INT AS five_class,
       CASE WHEN place <= 4 * labelled // 5 THEN 'train' WHEN place <= labelled THEN 'test' END AS split
FROM moves
