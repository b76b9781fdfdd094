WITH scores AS (
    SELECT model, task, symbol, y_true, 1 AS class_value, y_proba AS score
    FROM predictions
    WHERE task = 'direction' AND y_true IN (0, 1) AND isfinite(y_proba)
    UNION ALL
    SELECT model, task, symbol, y_true, unnest([0, 1, 2, 3, 4]), unnest(class_probs)
    FROM predictions
    WHERE task = 'five_class' AND y_true IN (0, 1, 2, 3, 4) AND len(class_probs) = 5
      AND len(list_filter(class_probs, lambda p: isfinite(p))) = 5
), ranked AS (
    SELECT *, y_true = class_value AS is_member, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM scores
    WINDOW rising AS (PARTITION BY model, task, symbol, class_value ORDER BY score)
), classes AS (
    SELECT model, task, symbol, class_value, count(*) AS n, sum(is_member::INT) AS members,
           sum(mean_rank) FILTER (is_member) AS rank_sum
    FROM ranked
    GROUP BY ALL
)
SELECT model, task, symbol, max(n) AS n_rows,
       avg((rank_sum - members * (members + 1) / 2) / nullif(members * (n - members), 0)) AS auc
FROM classes
GROUP BY ALL
