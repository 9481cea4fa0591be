-- Each district's coverage at the end of every quarter from its first due date to its last.
WITH premises AS (
    SELECT local_authority_district_ons_code AS ladcd, current_gigabit,
        IF(current_gigabit IS NOT TRUE, date_trunc('quarter', bduk_gis_final_coverage_date), NULL) AS pending
    FROM $current_2025
), quarters AS (
    SELECT ladcd, unnest(generate_series(min(pending), max(pending), INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM premises
    GROUP BY ladcd
)
SELECT ladcd, quarter_start, count(*) FILTER (pending = quarter_start) AS due,
    count(*) FILTER (pending <= quarter_start) AS cumulative_due,
    100 * count(*) FILTER (current_gigabit OR pending <= quarter_start) / count(*) AS projected_pct
FROM quarters JOIN premises USING (ladcd)
GROUP BY ladcd, quarter_start
