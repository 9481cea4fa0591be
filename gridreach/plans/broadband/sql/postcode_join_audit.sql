-- What becomes of each postcode text in the published dataset, counted on that dataset itself.
WITH listed AS (
    SELECT postcode, count(*) AS premises_rows
    FROM premises_2025
    WHERE regexp_full_match(local_authority_district_ons_code, 'E0600002[2-5]')
    GROUP BY postcode
), published AS (
    SELECT postcode, count(*) AS copies FROM $postcode_gigabit_2025 GROUP BY postcode
), squeezed AS (
    SELECT postcode, known,
        translate(postcode, 'abcdefghijklmnopqrstuvwxyz ' || chr(160), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS letters
    FROM (SELECT postcode, true AS known FROM postcode_points UNION ALL SELECT postcode, false FROM listed)
), repairs AS (
    SELECT DISTINCT postcode, min(postcode) FILTER (known) OVER (PARTITION BY letters) AS repair FROM squeezed
)
SELECT postcode, premises_rows, coalesce(copies, 0) AS output_rows, CASE
    WHEN copies = 1 THEN 'ok'
    WHEN copies > 1 THEN 'multiplied'
    WHEN postcode IS NULL OR postcode = '' THEN 'blank'
    WHEN postcode_points.postcode IS NOT NULL THEN 'other_district'
    WHEN repair IS NOT NULL THEN 'repairable'
    ELSE 'unknown'
END AS outcome, IF(outcome = 'repairable', repair, NULL) AS repaired_postcode
FROM listed
LEFT JOIN published USING (postcode)
LEFT JOIN postcode_points USING (postcode)
LEFT JOIN repairs USING (postcode)
