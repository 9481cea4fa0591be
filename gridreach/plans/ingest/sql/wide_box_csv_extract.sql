-- The good scanner lines inside the wide box.
SELECT * EXCLUDE (file_name, line_no)
FROM $typed_scanner_lines
WHERE latitude BETWEEN 51 AND 52 AND longitude BETWEEN -3 AND -1
