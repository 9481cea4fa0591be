-- The scanner lines after each header, with the reason why a line does not fit the declared layout.
WITH layout AS (
    SELECT list(column_name) AS names, list(column_type) AS types
    FROM (DESCRIBE SELECT * EXCLUDE (source_file, delivered_at) FROM signal_readings)
), checked AS (
    SELECT file_name, line_no, line_text, fields, names[list_position([
        CASE types[place]
            WHEN 'VARCHAR' THEN true
            WHEN 'DOUBLE' THEN regexp_full_match(fields[place], '-?\d+(\.\d+)?')
            ELSE regexp_full_match(fields[place], '-?\d+')
                AND TRY_CAST(fields[place] AS DOUBLE) BETWEEN -2147483648 AND 2147483647
        END FOR place IN range(1, 50)
    ], false)] AS misfit
    FROM $split_lines, layout
    WHERE kind = 'scanner' AND line_no > 1
)
SELECT *, TRY_CAST(fields[1] AS DOUBLE) AS latitude, TRY_CAST(fields[2] AS DOUBLE) AS longitude, CASE
    WHEN line_text = '' THEN 'blank'
    WHEN fields IS NULL THEN 'open_quote'
    WHEN len(fields) != 49 THEN 'field_count'
    WHEN misfit IS NOT NULL THEN 'bad_value'
END AS reason
FROM checked
