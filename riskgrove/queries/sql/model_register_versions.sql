-- The version that each run's publication gets.
-- uses: ordered_events
WITH publications AS (
    SELECT name AS model_name, run_id, min(seq) AS seq, min(logged_at) AS registered_at
    FROM ordered_events WHERE kind = 'model' AND name IS NOT NULL GROUP BY ALL
)
SELECT model_name,
       (coalesce(highest, 0) + row_number() OVER (PARTITION BY model_name ORDER BY seq))::INT
           AS model_version,
       run_id, registered_at, seq = max(seq) OVER (PARTITION BY model_name) AS is_latest
FROM publications
LEFT JOIN (SELECT model_name, max(model_version) AS highest FROM model_versions GROUP BY ALL)
    USING (model_name)
