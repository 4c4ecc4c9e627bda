-- The last clear report per account and month, dated to the month of the requests that it judges.
SELECT account_id, (date_trunc('month', due_month) - INTERVAL 1 MONTH)::DATE AS request_month,
       outcome_id, defaulted
FROM payment_outcomes WHERE defaulted IN (0, 1)
QUALIFY row_number() OVER (
    PARTITION BY account_id, request_month ORDER BY reported_at DESC, outcome_id DESC) = 1
