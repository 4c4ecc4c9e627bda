-- Each export's data rows with their values sorted by the types inferred for their own file.
-- uses: export_fields, csv_infer_schema
SELECT file_name, line_no, file_line, column_names, column_types,
       [TRY_CAST(fields[i] AS BIGINT) FOR i IN places IF column_types[i] = 'long'] AS long_values,
       [TRY_CAST(fields[i] AS DOUBLE) FOR i IN places IF column_types[i] = 'double'] AS double_values,
       [lower(fields[i]) = 'true' FOR i IN places IF column_types[i] = 'boolean'] AS boolean_values,
       [fields[i] FOR i IN places IF column_types[i] = 'string'] AS string_values
FROM export_fields
JOIN (
    SELECT file_name, list(inferred_type ORDER BY position) AS column_types,
           list(position ORDER BY position) AS places
    FROM csv_infer_schema GROUP BY file_name
) USING (file_name)
