-- Each experiment's three finished runs with the greatest training ROC area.
-- uses: run_summary, last_named_events
WITH logged AS (
    SELECT run_id,
           max(metric_value) FILTER (kind = 'metric' AND name = 'training_roc_auc') AS area,
           max(text_value) FILTER (kind = 'param' AND name = 'learning_rate') AS learning_rate,
           max(text_value) FILTER (kind = 'param' AND name = 'n_estimators') AS n_estimators
    FROM last_named_events GROUP BY ALL
)
SELECT experiment,
       (row_number() OVER (PARTITION BY experiment ORDER BY area DESC, run_id))::INT AS place,
       run_id, area AS training_roc_auc, learning_rate, n_estimators
FROM run_summary JOIN logged USING (run_id)
WHERE experiment IS NOT NULL AND status = 'FINISHED' AND isfinite(area)
QUALIFY place <= 3
