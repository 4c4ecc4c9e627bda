-- Per model and class, the accounts predicted as it and its mean probability.
-- uses: model_scores
SELECT model_id, class_name, count(row_no) AS row_count,
       count(*) FILTER (prediction = class_name) AS predicted_rows,
       avg(probabilities[list_position(classes, class_name)]) AS mean_probability
FROM (SELECT model_id, unnest(classes) AS class_name FROM model_versions)
LEFT JOIN (FROM model_scores WHERE request_id IS NULL) USING (model_id)
GROUP BY ALL
