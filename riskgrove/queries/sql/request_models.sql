-- Each distinct request with the model that it names, or else that name's latest.
-- uses: feature_rows, latest_models
SELECT row_no, request_id, finite, model_id
FROM feature_rows AS r
LEFT JOIN latest_models AS m
    ON m.model_name = r.model_name AND coalesce(m.model_version = r.model_version, newer = 0)
WHERE request_id IS NOT NULL
