-- The samples, features and malformed lines of every export.
-- uses: csv_filled_lines, csv_data_lines
SELECT file_name,
       count(d.line_no) - count(d.fault) AS num_samples,
       if(h.fields IS NULL, NULL, greatest(len(h.fields) - 2, 0))::INT AS num_features,
       count(d.fault) AS malformed_lines
FROM (SELECT DISTINCT file_name FROM raw_csv_lines)
LEFT JOIN (FROM csv_filled_lines WHERE folder = '/' AND place = 0) AS h USING (file_name)
LEFT JOIN (FROM csv_data_lines WHERE folder = '/') AS d USING (file_name)
GROUP BY ALL
