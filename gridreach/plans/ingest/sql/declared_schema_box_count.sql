-- Each file's good and rejected lines, and the good ones strictly inside the wide box.
SELECT file_name, count(line_no) - count(reason) AS good_rows, count(reason) AS rejected_rows,
    count(*) FILTER (reason IS NULL AND 51 < latitude AND latitude < 52 AND -3 < longitude AND longitude < -1) AS in_box
FROM (SELECT DISTINCT file_name FROM signal_lines)
LEFT JOIN $checked_scanner_lines USING (file_name)
GROUP BY file_name
