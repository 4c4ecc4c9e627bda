-- The valid two-class rows, each with the counts at or above its score and its run's totals.
SELECT run_id, label, score,
       count(*) OVER downwards AS flagged,
       (sum(label) OVER downwards)::BIGINT AS hits,
       rank() OVER downwards - 1 AS higher,
       count(*) OVER run AS row_count,
       (sum(label) OVER run)::BIGINT AS positives
FROM holdout_scores
WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
WINDOW run AS (PARTITION BY run_id), downwards AS (PARTITION BY run_id ORDER BY score DESC)
