-- The rows and defaults of every dataset version.
-- uses: dataset_versions
SELECT dataset_name, dataset_version, v.upload_id, count(a.upload_id) AS row_count,
       count(*) FILTER (default_payment_next_month = 1) AS defaults, skipped_uploads
FROM dataset_versions AS v LEFT JOIN credit_accounts AS a ON a.upload_id = v.upload_id
GROUP BY ALL
