-- Every data line with its file's header, its trimmed fields and what is wrong with its form.
-- uses: csv_filled_lines
SELECT l.folder, l.file_name, l.line_no, l.line, h.fields AS names,
       [trim(field, ' ') FOR field IN l.fields] AS fields,
       CASE WHEN l.fields IS NULL THEN 'bad_quotes'
            WHEN len(l.fields) > len(h.fields) THEN 'too_many_fields' END AS fault
FROM csv_filled_lines AS l
JOIN csv_filled_lines AS h USING (folder, file_name)
WHERE l.place > 0 AND h.place = 0 AND h.fields IS NOT NULL
