-- Each model's requests per month, and its scores on those whose outcome is known.
-- uses: request_risks, final_outcomes
SELECT model_id, request_month, count(*) AS requests, count(defaulted) AS matched,
       count(*) FILTER (defaulted = 1) AS defaults,
       avg(((margin > 0)::INT = defaulted)::INT) AS accuracy,
       avg(-ln(least(greatest(if(defaulted = 1, probability, 1 - probability), 1e-15), 1 - 1e-15)))
           FILTER (defaulted IS NOT NULL) AS log_loss
FROM request_risks LEFT JOIN final_outcomes USING (account_id, request_month)
GROUP BY ALL
