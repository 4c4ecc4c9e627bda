-- The mean score and the default rate in ten score bands per run.
-- uses: ranked_scores
SELECT run_id, least(floor(score * 10), 9)::INT AS band, count(*) AS row_count,
       sum(label)::BIGINT AS defaults, avg(score) AS mean_score, avg(label) AS default_rate
FROM ranked_scores GROUP BY run_id, band
