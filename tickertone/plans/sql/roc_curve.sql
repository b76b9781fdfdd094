SELECT DISTINCT model, y_proba AS threshold,
       sum(y_true) OVER above::BIGINT AS true_positives, sum(1 - y_true) OVER above::BIGINT AS false_positives,
       sum(y_true) OVER above / nullif(sum(y_true) OVER whole, 0) AS tpr,
       sum(1 - y_true) OVER above / nullif(sum(1 - y_true) OVER whole, 0) AS fpr
FROM predictions
WHERE task = 'direction' AND y_true IN (0, 1) AND isfinite(y_proba)
WINDOW whole AS (PARTITION BY model), above AS (PARTITION BY model ORDER BY y_proba DESC)
