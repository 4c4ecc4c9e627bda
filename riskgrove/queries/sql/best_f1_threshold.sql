-- Each run's cut-off with the greatest F1.
-- uses: ranked_scores
SELECT run_id, score AS threshold, flagged, hits / flagged AS precision,
       hits / positives AS recall, 2 * hits / (flagged + positives) AS f1
FROM ranked_scores WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, score DESC) = 1
