-- The 100 accounts of each upload with the greatest margins.
-- uses: account_risks
SELECT upload_id,
       (row_number() OVER (PARTITION BY upload_id ORDER BY max(margin) DESC, account_id))::INT
           AS risk_rank,
       account_id, max(probability) AS probability
FROM account_risks WHERE account_id IS NOT NULL
GROUP BY upload_id, account_id
QUALIFY risk_rank <= 100
