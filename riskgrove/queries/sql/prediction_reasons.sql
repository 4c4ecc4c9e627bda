-- The three greatest contributions to each request that is predicted to default.
-- uses: request_risks, tree_walks, feature_names
WITH steps AS (
    SELECT request_id, model_id, positions, outputs,
           unnest([1, n1, n2]) AS parent, unnest([n1, n2, n3]) AS child
    FROM request_risks JOIN tree_walks USING (row_no, model_id) WHERE margin > 0
), summed AS (
    SELECT request_id, positions[parent] AS position,
           sum(learning_rate * (outputs[child] - outputs[parent])) AS contribution
    FROM steps JOIN model_versions USING (model_id) GROUP BY ALL
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY contribution DESC, position))::INT
           AS reason_no,
       name AS feature, contribution
FROM summed JOIN feature_names USING (position) WHERE contribution > 1e-9
QUALIFY reason_no <= 3
