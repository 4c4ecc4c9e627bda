-- Each run's ROC area, from the mean ranks of its positive rows.
-- uses: ranked_scores
SELECT run_id, positives, row_count - positives AS negatives,
       (sum(label * (row_count - (higher + flagged - 1) / 2)) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM ranked_scores GROUP BY run_id, positives, row_count
