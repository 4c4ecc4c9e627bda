-- Every account's predicted class and default probability.
-- uses: feature_rows, account_risks
SELECT a.upload_id, a.account_id, prediction, probability
FROM feature_rows AS a LEFT JOIN account_risks USING (row_no)
WHERE a.request_id IS NULL
