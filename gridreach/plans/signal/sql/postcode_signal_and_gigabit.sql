-- Each postcode's gigabit share beside the levels in its square.
WITH gigabit AS (
    SELECT postcode, count(*) AS premises, avg(100 * current_gigabit::INT) AS gigabit_pct
    FROM $current_2025
    GROUP BY postcode
), levels AS (
    SELECT plan_no, max(level) AS best_rsrp, sum((level >= -105)::INT)::INT AS operators_good
    FROM $square_levels
    GROUP BY plan_no
)
SELECT postcode, premises, gigabit_pct, plan_no, best_rsrp, operators_good,
    IF(gigabit_pct + best_rsrp IS NULL, NULL, gigabit_pct < 50 AND best_rsrp < -105) AS underserved
FROM gigabit
JOIN $postcode_positions USING (postcode)
LEFT JOIN $decoded_squares
    ON xmin = floor(easting / 1000) * 1000 AND easting > xmin AND northing > ymin AND northing < ymax
LEFT JOIN levels USING (plan_no)
