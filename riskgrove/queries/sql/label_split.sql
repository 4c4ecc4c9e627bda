-- The accounts' key and features, followed by the label.
SELECT * EXCLUDE (upload_id, next_month_status, default_payment_next_month),
       default_payment_next_month AS label
FROM credit_accounts
