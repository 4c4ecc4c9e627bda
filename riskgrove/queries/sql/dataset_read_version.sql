-- The rows of version 'initial' of the dataset 'credit-card'.
-- uses: dataset_versions
SELECT credit_accounts.*
FROM credit_accounts JOIN dataset_versions USING (upload_id)
WHERE dataset_name = 'credit-card' AND dataset_version = 'initial'
