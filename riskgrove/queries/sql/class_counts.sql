-- Per run and class: its hits, its predicted and its true rows, and the measures from these.
WITH used AS (FROM holdout_scores WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT run_id, class_id,
       count(*) FILTER (label = class_id AND prediction = class_id) AS hits,
       count(*) FILTER (prediction = class_id) AS predicted,
       count(*) FILTER (label = class_id) AS support,
       if(predicted = 0, 0, hits / predicted) AS precision,
       if(support = 0, 0, hits / support) AS recall,
       2 * hits / (predicted + support) AS f1
FROM used
JOIN (SELECT run_id, label AS class_id FROM used UNION SELECT run_id, prediction FROM used)
    USING (run_id)
GROUP BY run_id, class_id
