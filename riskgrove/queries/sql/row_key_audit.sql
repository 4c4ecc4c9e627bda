-- Per upload, the null keys, the repeated keys and the keys whose rows differ.
WITH keys AS (
    SELECT upload_id, account_id, count(*) AS copies, count(DISTINCT a) AS variants
    FROM credit_accounts AS a GROUP BY ALL
)
SELECT upload_id, sum(copies)::BIGINT AS row_count,
       sum(if(account_id IS NULL, copies, 0))::BIGINT AS null_keys,
       count(account_id) AS distinct_keys,
       count(account_id) FILTER (copies > 1) AS repeated_keys,
       count(account_id) FILTER (variants > 1) AS conflicting_keys,
       null_keys = 0 AND repeated_keys = 0 AS key_is_unique
FROM keys GROUP BY upload_id
