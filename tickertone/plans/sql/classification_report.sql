-- uses: confusion_matrix
WITH diagonal AS (
    SELECT model, task, symbol, true_class AS class_value, row_count AS hits,
           sum(row_count) OVER (PARTITION BY model, task, symbol, true_class)::BIGINT AS support,
           sum(row_count) OVER (PARTITION BY model, task, symbol, predicted_class) AS answers
    FROM confusion_matrix
    QUALIFY true_class = predicted_class
), classes AS (
    SELECT *, coalesce(hits / nullif(answers, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM diagonal
)
SELECT model, task, symbol, class_value, support, p AS "precision", r AS recall, f1,
       sum(hits) OVER g / sum(support) OVER g AS accuracy,
       avg(p) OVER g AS macro_precision, avg(r) OVER g AS macro_recall, avg(f1) OVER g AS macro_f1,
       sum(p * support) OVER g / sum(support) OVER g AS weighted_precision,
       sum(r * support) OVER g / sum(support) OVER g AS weighted_recall,
       sum(f1 * support) OVER g / sum(support) OVER g AS weighted_f1
FROM classes
WINDOW g AS (PARTITION BY model, task, symbol)
