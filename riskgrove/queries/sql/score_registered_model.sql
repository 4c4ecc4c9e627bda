-- The answer to every distinct request.
-- uses: request_models, model_scores
SELECT r.request_id,
       CASE WHEN r.model_id IS NULL THEN 'unknown_model'
            WHEN r.finite THEN 'ok' ELSE 'bad_features' END AS status,
       r.model_id, prediction, list_max(probabilities) AS confidence
FROM request_models AS r LEFT JOIN model_scores USING (row_no, model_id)
