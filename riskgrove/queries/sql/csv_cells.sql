-- One row per data line and feature or label, with the field's value if it is a number.
-- uses: csv_data_lines, feature_names
SELECT folder, file_name, line_no, fault, fields[1] AS first_field, position, name,
       fields[if(folder = '/', list_position(names[2:], header_name) + 1,
                 list_position(names, header_name))] AS field,
       CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf')
            THEN TRY_CAST(field AS DOUBLE) END AS value
FROM csv_data_lines, feature_names
