-- The population stability index of each model's monthly scores against the accounts' scores.
-- uses: request_risks, model_scores
WITH observed AS (
    SELECT model_id, request_month, count(*) AS requests,
           histogram(least(floor(10 * probability), 9)::BIGINT) AS request_bands
    FROM request_risks GROUP BY ALL
), baseline AS (
    SELECT model_id, count(*) AS account_rows,
           histogram(least(floor(10 * probability), 9)::BIGINT) AS account_bands
    FROM model_scores WHERE request_id IS NULL GROUP BY ALL
), shares AS (
    SELECT model_id, request_month, requests, coalesce(account_rows, 0) AS baseline_rows,
           (coalesce(request_bands[band], 0) + 1) / (requests + 10) AS a,
           (coalesce(account_bands[band], 0) + 1) / (baseline_rows + 10) AS b
    FROM (SELECT *, unnest(range(10)) AS band FROM observed) LEFT JOIN baseline USING (model_id)
)
SELECT model_id, request_month, requests, baseline_rows, sum((a - b) * ln(a / b)) AS stability_index
FROM shares GROUP BY ALL
