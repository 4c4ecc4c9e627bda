-- Every two-class model's scores on the labelled accounts.
-- uses: model_scores
WITH used AS (
    SELECT model_id, label, margin > 0 AS flagged, if(label = 1, probability, 1 - probability) AS p,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM model_scores WHERE label IN (0, 1)
    WINDOW upwards AS (PARTITION BY model_id ORDER BY margin)
)
SELECT model_name, model_version, count(label) AS row_count,
       avg((flagged::INT = label)::INT) AS accuracy,
       coalesce(2 * sum(label * flagged::INT) / nullif(sum(label + flagged::INT), 0), 0) AS f1,
       avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) FILTER (p IS NOT NULL) AS log_loss,
       (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
FROM model_versions LEFT JOIN used USING (model_id)
WHERE len(classes) = 2
GROUP BY ALL
