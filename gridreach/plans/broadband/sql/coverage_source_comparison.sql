-- Each postcode's gigabit share by the premises release and by the coverage files.
SELECT postcode, premises, release_pct, coverage_pct, round(release_pct - coverage_pct, 6) AS gap
FROM (
    SELECT postcode, count(current_gigabit) AS premises, avg(100 * current_gigabit::INT) AS release_pct
    FROM $current_2024
    GROUP BY postcode
) JOIN (
    SELECT postcode_space AS postcode, max(gigabit_pct) AS coverage_pct FROM $coverage_union_by_name GROUP BY ALL
) USING (postcode)
WHERE postcode != '' AND gap IS NOT NULL
