-- Every scored run's held-out metrics and last parameters, in long form.
-- uses: report_summary, run_summary, last_named_events
WITH scores AS (FROM report_summary WHERE row_name = 'weighted avg'), records AS (
    SELECT run_id, 'metric' AS kind,
           'test_' || unnest(['samples', 'accuracy', 'precision', 'recall', 'f1']) AS name,
           unnest([support, recall, precision, recall, f1]) AS metric_value
    FROM scores
    UNION ALL BY NAME
    SELECT run_id, kind, name, text_value
    FROM last_named_events JOIN scores USING (run_id) WHERE kind = 'param'
)
SELECT run_id, kind, name, experiment, metric_value, text_value
FROM records LEFT JOIN run_summary USING (run_id)
