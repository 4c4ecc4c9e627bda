-- How accounts move between classes from each name's previous version to its latest.
-- uses: model_scores, latest_models
WITH predicted AS (
    SELECT row_no, model_name, model_version, newer, prediction
    FROM model_scores JOIN latest_models USING (model_id) WHERE request_id IS NULL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY model_name) AS share
FROM (
    SELECT model_name, a.prediction AS old_prediction, b.prediction AS new_prediction,
           a.model_version AS old_version, b.model_version AS new_version, count(*) AS row_count
    FROM predicted AS a JOIN predicted AS b USING (row_no, model_name)
    WHERE a.newer = 1 AND b.newer = 0
    GROUP BY ALL
)
