-- The true and false positives and their rates at every score of each run.
-- uses: ranked_scores
SELECT DISTINCT run_id, score AS threshold, hits AS true_positives,
       flagged - hits AS false_positives, hits / nullif(positives, 0) AS tpr,
       (flagged - hits) / nullif(row_count - positives, 0) AS fpr
FROM ranked_scores
