-- Every data row with its features and label, and in an export its key.
-- uses: csv_cells
SELECT folder, file_name,
       CASE WHEN folder = '/' AND regexp_full_match(first_field, '[+-]?[0-9]+')
            THEN TRY_CAST(first_field AS BIGINT) END AS account_id,
       v[1] AS limit_bal, v[2] AS sex, v[3] AS education, v[4] AS marriage, v[5] AS age,
       v[6] AS pay_0, v[7] AS pay_2, v[8] AS pay_3, v[9] AS pay_4, v[10] AS pay_5, v[11] AS pay_6,
       v[12] AS bill_amt1, v[13] AS bill_amt2, v[14] AS bill_amt3,
       v[15] AS bill_amt4, v[16] AS bill_amt5, v[17] AS bill_amt6,
       v[18] AS pay_amt1, v[19] AS pay_amt2, v[20] AS pay_amt3,
       v[21] AS pay_amt4, v[22] AS pay_amt5, v[23] AS pay_amt6,
       v[24] AS default_payment_next_month
FROM (
    SELECT folder, file_name, line_no, first_field, list(value ORDER BY position) AS v
    FROM csv_cells WHERE fault IS NULL GROUP BY ALL
)
