-- Precision and recall at every score of each run.
-- uses: ranked_scores
SELECT DISTINCT run_id, score AS threshold, flagged, hits / flagged AS precision,
       hits / nullif(positives, 0) AS recall
FROM ranked_scores
