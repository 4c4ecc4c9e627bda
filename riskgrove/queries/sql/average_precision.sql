-- The mean, over each run's positive rows, of the precision at their scores.
-- uses: ranked_scores
SELECT run_id, count(*) AS row_count, avg(label) AS default_rate,
       avg(hits / flagged) FILTER (label = 1) AS average_precision
FROM ranked_scores GROUP BY run_id
