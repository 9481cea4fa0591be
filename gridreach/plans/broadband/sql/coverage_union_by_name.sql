-- The coverage records, read by the names in their own file's header.
WITH lines AS (
    SELECT * FROM $split_lines WHERE kind = 'coverage'
), records AS (
    SELECT file_name, line.line_no, [
        line.fields[list_position(header.fields, name)] FOR name IN [
            'postcode', 'postcode_space', 'premises', 'superfast_pct', 'gigabit_pct', 'full_fibre_pct',
            'below_10mbit_pct', 'remarks'
        ]
    ] AS f, [IF(regexp_full_match(text, '-?\d+(\.\d+)?'), TRY_CAST(text AS DOUBLE), NULL) FOR text IN f] AS n
    FROM lines line JOIN lines header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no > 1 AND len(line.fields) = len(header.fields)
)
SELECT file_name, line_no, f[1] AS postcode, f[2] AS postcode_space,
    IF(regexp_full_match(f[3], '-?\d+'), TRY_CAST(f[3] AS BIGINT), NULL) AS premises,
    n[4] AS superfast_pct, n[5] AS gigabit_pct, n[6] AS full_fibre_pct, n[7] AS below_10mbit_pct, f[8] AS remarks
FROM records
