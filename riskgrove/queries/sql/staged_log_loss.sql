-- Every two-class model's log loss and accuracy after each of its rounds.
-- uses: tree_walks, feature_rows
WITH steps AS (
    SELECT row_no, model_id, round_no, leaf_value FROM tree_walks
    UNION ALL
    SELECT row_no, model_id, 0, 0 FROM tree_walks WHERE round_no = 1
), staged AS (
    SELECT model_id, round_no, label,
           base_margins[1] + learning_rate * sum(leaf_value) OVER (
               PARTITION BY row_no, model_id ORDER BY round_no) AS margin
    FROM steps JOIN model_versions USING (model_id) JOIN feature_rows USING (row_no)
    WHERE len(classes) = 2 AND label IN (0, 1)
)
SELECT model_id, round_no,
       avg(-ln(least(greatest(1 / (1 + exp(if(label = 1, -margin, margin))), 1e-15), 1 - 1e-15)))
           AS log_loss,
       avg(((margin > 0)::INT = label)::INT) AS accuracy
FROM staged GROUP BY ALL
