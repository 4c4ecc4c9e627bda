-- The non-blank lines of all data files, split into fields. A header has place 0, data lines more.
-- Exports have the folder '/', which no real folder can have. Wrongly quoted lines have no fields.
WITH all_lines AS (
    SELECT '/' AS folder, file_name, line_no, line FROM raw_csv_lines
    UNION ALL
    SELECT folder, file_name, line_no, line FROM split_csv_lines
    WHERE file_name[1] NOT IN ('_', '.')
), cleaned AS (
    SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') || ',' AS closed
    FROM all_lines
)
SELECT folder, file_name, line_no, line,
       row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no)
           - if(folder = '/', 2, 1) AS place,
       CASE WHEN regexp_full_match(closed, '(("([^"]|"")*"|[^",]*),)*') THEN [
           if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
           FOR field IN regexp_extract_all(closed, '("([^"]|"")*"|[^",]*),')
       ] END AS fields
FROM cleaned
WHERE NOT regexp_full_match(closed, '[ \t]*,')
