-- For every row with finite features and every tree: the nodes on its way, and its leaf's value.
-- Accounts walk all models, requests those of their name. A walk that has ended stays at its leaf.
-- uses: feature_rows, feature_names
WITH trees AS (
    SELECT model_id, round_no, margin_no,
           list(position ORDER BY node_no) AS positions,
           list(threshold ORDER BY node_no) AS thresholds,
           list(node_value ORDER BY node_no) AS outputs
    FROM (SELECT model_id, round_no, margin_no, unnest(range(1, 16)) AS node_no
          FROM model_nodes AS roots WHERE roots.node_no = 1)
    LEFT JOIN model_nodes USING (model_id, round_no, margin_no, node_no)
    LEFT JOIN feature_names ON name = feature
    GROUP BY ALL
)
SELECT row_no, model_id, round_no, margin_no, positions, outputs,
       coalesce(2 + (floats[positions[1]]::DOUBLE > thresholds[1])::INT, 1) AS n1,
       coalesce(2 * n1 + (floats[positions[n1]]::DOUBLE > thresholds[n1])::INT, n1) AS n2,
       coalesce(2 * n2 + (floats[positions[n2]]::DOUBLE > thresholds[n2])::INT, n2) AS n3,
       outputs[n3] AS leaf_value
FROM feature_rows AS r
JOIN model_versions AS m ON r.request_id IS NULL OR r.model_name = m.model_name
JOIN trees USING (model_id)
WHERE finite
