-- Accounts and distinct requests, numbered, with their features in one list.
SELECT row_number() OVER () AS row_no, *, default_payment_next_month AS label,
       [limit_bal, sex, education, marriage, age, pay_0, pay_2, pay_3, pay_4, pay_5, pay_6,
        bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6,
        pay_amt1, pay_amt2, pay_amt3, pay_amt4, pay_amt5, pay_amt6] AS x,
       [coalesce(TRY_CAST(v AS FLOAT), sign(v) * 'inf'::FLOAT) FOR v IN x] AS floats,
       len([v FOR v IN x IF isfinite(v)]) = 23 AS finite
FROM (FROM credit_accounts UNION ALL BY NAME SELECT DISTINCT * FROM score_requests)
