-- Each train and test file's shape, and how its header differs from the expected one.
-- uses: csv_filled_lines, csv_data_lines, feature_names
WITH files AS (
    SELECT folder, file_name, coalesce(h.fields, []) AS header, count(d.line_no) AS row_count
    FROM (SELECT DISTINCT folder, file_name FROM split_csv_lines
          WHERE file_name[1] NOT IN ('_', '.'))
    LEFT JOIN (FROM csv_filled_lines WHERE place = 0) AS h USING (folder, file_name)
    LEFT JOIN (FROM csv_data_lines WHERE fault IS NULL) AS d USING (folder, file_name)
    GROUP BY ALL
)
SELECT folder, file_name, row_count, len(header)::INT AS column_count,
       (count(*) FILTER (NOT list_contains(header, header_name)))::INT AS missing_columns,
       (column_count - 24 + missing_columns)::INT AS extra_columns,
       (count(*) FILTER (list_position(header, header_name) <> position))::INT AS moved_columns,
       missing_columns + extra_columns + moved_columns = 0 AS matches
FROM files, feature_names
GROUP BY folder, file_name, row_count, header
