-- Each dataset version with the upload that made it.
SELECT *, count(*) OVER (PARTITION BY dataset_name, dataset_version) - 1 AS skipped_uploads
FROM dataset_uploads
QUALIFY row_number() OVER (
    PARTITION BY dataset_name, dataset_version ORDER BY submitted_at, upload_id) = 1
