-- The scanner and coverage lines with their unquoted fields: null for an empty field, no list if a quote is open.
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(([^",][^,]*|"([^"]|"")*")?,)+') THEN [
    nullif(IF(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')
    FOR field IN regexp_extract_all(line_text || ',', '([^",][^,]*|"([^"]|"")*")?,')
] END AS fields
FROM (SELECT 'scanner' AS kind, * FROM signal_lines UNION ALL SELECT 'coverage', * FROM coverage_lines)
