-- The accounts' features and label as they come back from CSV, where NaN is an empty field.
SELECT CASE WHEN NOT isnan(COLUMNS(*)) THEN COLUMNS(*) END
FROM (SELECT * EXCLUDE (account_id, upload_id, next_month_status) FROM credit_accounts)
