-- Every cell of each run's confusion matrix.
-- uses: class_counts
SELECT t.run_id, t.class_id AS label, p.class_id AS prediction, count(h.run_id) AS row_count,
       if(t.support = 0, 0, row_count / t.support) AS share
FROM class_counts AS t
JOIN class_counts AS p ON p.run_id = t.run_id
LEFT JOIN holdout_scores AS h
    ON h.run_id = t.run_id AND h.label = t.class_id AND h.prediction = p.class_id
GROUP BY t.run_id, t.class_id, p.class_id, t.support
