WITH cells AS (
    SELECT model, task, symbol, y_true AS true_class, y_pred AS predicted_class, count(*) AS row_count
    FROM predictions
    WHERE task IN ('direction', 'five_class') AND isfinite(y_true) AND isfinite(y_pred)
    GROUP BY ALL
), classes AS (
    SELECT DISTINCT model, task, symbol, unnest([true_class, predicted_class]) FROM cells
)
SELECT model, task, symbol, true_class, predicted_class, coalesce(row_count, 0) AS row_count
FROM classes AS truths (model, task, symbol, true_class)
JOIN classes AS answers (model, task, symbol, predicted_class) USING (model, task, symbol)
LEFT JOIN cells USING (model, task, symbol, true_class, predicted_class)
