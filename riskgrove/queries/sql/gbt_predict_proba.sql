-- Every scorable account's probability of each status.
-- uses: model_scores, latest_models
SELECT * EXCLUDE (prediction), class_name = prediction AS is_predicted
FROM (
    SELECT upload_id, account_id, unnest(s.classes) AS class_name,
           unnest(probabilities) AS probability, prediction
    FROM model_scores AS s JOIN latest_models USING (model_id)
    WHERE request_id IS NULL AND model_name = 'account_status_model' AND newer = 0
)
