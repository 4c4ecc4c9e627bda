-- The accounts without their row key.
SELECT * EXCLUDE (account_id) FROM credit_accounts
