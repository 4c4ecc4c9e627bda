-- Each run's accuracy and its plain and weighted means over the classes.
-- uses: class_counts
SELECT run_id, 'accuracy' AS row_name, sum(hits) / sum(support) AS precision,
       sum(hits) / sum(support) AS recall, sum(hits) / sum(support) AS f1,
       sum(support)::BIGINT AS support
FROM class_counts GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM class_counts GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM class_counts GROUP BY run_id
