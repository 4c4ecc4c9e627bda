-- Per upload and column, the nulls, NaNs and infinities, and the label's classes.
-- uses: feature_rows, feature_names
SELECT upload_id, name AS column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count,
       CASE WHEN position = 24 THEN count(DISTINCT value) END AS class_count,
       null_count + nan_count + infinite_count = 0 AND coalesce(class_count >= 2, true) AS passes
FROM (
    SELECT upload_id, name, position, if(position = 24, label, x[position]) AS value
    FROM feature_rows, feature_names WHERE request_id IS NULL
)
GROUP BY upload_id, name, position
