-- The good scanner lines inside the region.
SELECT * EXCLUDE (line_no)
FROM $typed_scanner_lines
WHERE latitude BETWEEN 51.27 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252
