-- The shape of each upload's usable rows.
-- uses: feature_rows
SELECT upload_id, count(*) AS num_rows, max(len(x))::INT AS num_features
FROM feature_rows WHERE finite AND label IN (0, 1) GROUP BY ALL
