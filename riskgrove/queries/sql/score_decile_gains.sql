-- The defaults caught and the lift in each tenth of a run's rows.
-- uses: ranked_scores
SELECT run_id, (1 + 10 * higher // r.row_count)::INT AS decile, count(*) AS row_count,
       sum(label)::BIGINT AS defaults, min(score) AS min_score,
       max(hits) / nullif(max(positives), 0) AS captured_share,
       avg(label) / nullif(max(positives / r.row_count), 0) AS lift
FROM ranked_scores AS r GROUP BY run_id, decile
