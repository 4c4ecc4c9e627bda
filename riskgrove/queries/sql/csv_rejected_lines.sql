-- The export lines that training cannot use, each with the first reason that applies.
-- uses: csv_cells
WITH judged AS (
    SELECT file_name, line_no, fault,
           arg_min(name, position) FILTER (
               fault IS NULL AND position < 24 AND NOT coalesce(isfinite(value), false)) AS feature,
           count(*) FILTER (position = 24 AND value IN (0, 1)) = 0 AS bad_label
    FROM csv_cells WHERE folder = '/' GROUP BY ALL
)
SELECT file_name, line_no,
       coalesce(fault, if(feature IS NULL, 'bad_label', 'bad_feature')) AS reason, feature, line
FROM judged JOIN raw_csv_lines USING (file_name, line_no)
WHERE fault IS NOT NULL OR feature IS NOT NULL OR bad_label
