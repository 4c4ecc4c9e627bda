-- Each run's mean negative log probability of the true class.
WITH given AS (
    SELECT *, CASE WHEN class_probs IS NOT NULL THEN if(label >= 0, class_probs[label + 1], NULL)
                   WHEN label IN (0, 1) THEN score END AS stated
    FROM holdout_scores
), used AS (
    SELECT run_id, CASE WHEN stated BETWEEN 0 AND 1
                        THEN if(class_probs IS NULL AND label = 0, 1 - stated, stated) END AS p
    FROM given
)
SELECT run_id, count(p) AS row_count, count(*) - count(p) AS skipped_rows,
       avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) FILTER (p IS NOT NULL) AS log_loss
FROM used GROUP BY ALL
