-- The scorable accounts under the latest default model.
-- uses: model_scores, latest_models
SELECT model_scores.*
FROM model_scores JOIN latest_models USING (model_id)
WHERE request_id IS NULL AND model_name = 'credit_defaults_model' AND newer = 0
