-- Every walked row's margin, class probabilities and predicted class under each model.
-- uses: tree_walks, feature_rows
WITH per_margin AS (
    SELECT row_no, model_id, margin_no, list_sum(list(leaf_value ORDER BY round_no)) AS leaf_sum
    FROM tree_walks GROUP BY ALL
), per_model AS (
    SELECT row_no, model_id, classes,
           list(base_margins[margin_no + 1] + learning_rate * leaf_sum ORDER BY margin_no)
               AS margins
    FROM per_margin JOIN model_versions USING (model_id) GROUP BY ALL
), weighed AS (
    SELECT *, if(len(classes) = 2, [0, margins[1]], margins) AS logits,
           list_sum([exp(logit) FOR logit IN logits]) AS total_weight
    FROM per_model
)
SELECT feature_rows.* EXCLUDE (model_name, model_version), model_id, classes,
       margins[1] AS margin, 1 / (1 + exp(-margin)) AS probability,
       [exp(logit) / total_weight FOR logit IN logits] AS probabilities,
       classes[list_position(logits, list_max(logits))] AS prediction
FROM weighed JOIN feature_rows USING (row_no)
