-- Every account's features as 32-bit floats, beside its key and label.
-- uses: feature_rows
SELECT upload_id, account_id, label, floats AS features
FROM feature_rows WHERE request_id IS NULL
