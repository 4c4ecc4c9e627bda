-- The requests that a two-class model has scored.
-- uses: request_models, model_scores
SELECT model_scores.*, date_trunc('month', requested_at)::DATE AS request_month
FROM request_models JOIN model_scores USING (row_no, model_id)
WHERE len(classes) = 2
