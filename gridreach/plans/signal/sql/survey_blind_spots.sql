-- The inhabited squares, from the longest unsurveyed down.
WITH inhabited AS (
    SELECT plan_no, count(*) AS premises
    FROM $current_2025
    JOIN $postcode_positions USING (postcode)
    JOIN $decoded_squares
        ON xmin = floor(easting / 1000) * 1000 AND easting > xmin AND northing > ymin AND northing < ymax
    GROUP BY plan_no
), driven AS (
    SELECT plan_no, count(DISTINCT (source_file, rnum)) AS readings, max(month) AS last_month
    FROM $placed_readings
    GROUP BY plan_no
)
SELECT plan_no, premises, coalesce(readings, 0) AS readings, last_month, (row_number() OVER in_turn)::INT AS priority,
    100 * sum(premises) OVER in_turn / sum(premises) OVER () AS cumulative_pct
FROM inhabited
LEFT JOIN driven USING (plan_no)
WINDOW in_turn AS (ORDER BY last_month NULLS FIRST, premises DESC, plan_no)
