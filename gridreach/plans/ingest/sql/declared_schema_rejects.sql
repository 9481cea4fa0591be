-- The faulty scanner lines.
SELECT file_name, line_no, reason, IF(reason = 'bad_value', misfit, NULL) AS bad_column, line_text
FROM $checked_scanner_lines
WHERE reason IS NOT NULL
