WITH steps AS (
    SELECT model, symbol, y_true, y_true - y_pred AS miss,
           (y_true > lag(y_true) OVER in_order) = (y_pred > lag(y_pred) OVER in_order) AS agrees
    FROM predictions
    WHERE task = 'close' AND isfinite(y_true) AND isfinite(y_pred)
    WINDOW in_order AS (PARTITION BY model, symbol ORDER BY predicted_for, prediction_id)
)
SELECT model, symbol, count(*) AS n_rows, avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae,
       100 * avg(abs(miss / nullif(y_true, 0))) AS mape,
       CASE WHEN n_rows = 1 THEN NULL
            WHEN count(DISTINCT y_true) = 1 THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(y_true) END AS r2,
       avg(agrees::INT) AS direction_accuracy
FROM steps
GROUP BY model, symbol
