-- Each export's columns with the first type that fits all of their values.
-- uses: csv_filled_lines, csv_data_lines
WITH header_columns AS (
    SELECT file_name, unnest(fields) AS name, generate_subscripts(fields, 1) AS position
    FROM csv_filled_lines WHERE folder = '/' AND place = 0
), named AS (
    SELECT file_name, position, concat_ws('.', name,
               nullif(row_number() OVER (PARTITION BY file_name, name ORDER BY position) - 1, 0)
           ) AS column_name
    FROM header_columns
), cells AS (
    SELECT named.*, line_no,
           CASE WHEN fields[position] NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL')
                THEN fields[position] END AS v
    FROM named
    LEFT JOIN (FROM csv_data_lines WHERE folder = '/' AND fault IS NULL) USING (file_name)
)
SELECT file_name, position::INT AS position, column_name,
       CASE WHEN count(v) = 0 THEN 'double'
            WHEN count(TRY_CAST(v AS BIGINT)) = count(v)
                 AND bool_and(regexp_full_match(v, '[+-]?[0-9]+')) THEN 'long'
            WHEN bool_and(regexp_full_match(
                     v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf')) THEN 'double'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(v) AS missing_count, count(v) AS value_count
FROM cells
GROUP BY file_name, position, column_name
