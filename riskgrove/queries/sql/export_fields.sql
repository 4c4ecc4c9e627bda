-- Each export's data rows with their place in the file, unique column names and one text per column.
-- uses: csv_filled_lines, csv_data_lines
WITH numbered AS (
    SELECT file_name, [
        [concat_ws('.', name, nullif(len([n FOR n IN fields[:i] IF n = name]) - 1, 0))]
        FOR name, i IN fields
    ] AS names
    FROM csv_filled_lines WHERE folder = '/' AND place = 0
), named AS (
    SELECT file_name, list_reduce(names, lambda taken, next: list_append(taken, list_filter(
        [next[1] || repeat('.1', k) FOR k IN range(len(taken) + 1)],
        lambda candidate: NOT list_contains(taken, candidate)
    )[1])) AS column_names
    FROM numbered
), ranked AS (
    SELECT file_name, line_no,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS file_line
    FROM raw_csv_lines
)
SELECT file_name, line_no, file_line, column_names, [
    CASE WHEN fields[i] NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL') THEN fields[i] END
    FOR name, i IN column_names
] AS fields
FROM csv_data_lines JOIN named USING (file_name) JOIN ranked USING (file_name, line_no)
WHERE folder = '/' AND fault IS NULL
