-- uses: sequence_windows
WITH margins AS (
    SELECT *, list_sum(list_transform(history, lambda step, j: j * step[3])) / 100
              + IF(history[30][1] > history[1][1], 0.25, -0.25) AS z
    FROM sequence_windows
)
SELECT symbol, trade_date, split, label, 1 / (1 + exp(-z)) AS prob_up, (round(prob_up, 6) > 0.5)::INT AS prediction
FROM margins
