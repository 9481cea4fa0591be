-- Each premises by the last release that lists it.
WITH listings AS (
    SELECT *, gis_final_coverage_date AS final_coverage_date, '2024-09' AS label FROM $current_2024
    UNION ALL BY NAME
    SELECT *, bduk_gis_final_coverage_date AS final_coverage_date, '2025-01' AS label FROM $current_2025
)
SELECT uprn, postcode, local_authority_district_ons_code AS district_code, subsidy_control_status, current_gigabit,
    final_coverage_date, supplier, bduk_gis_supplier, min(label) OVER (PARTITION BY uprn) AS first_release,
    label AS last_release, label = '2025-01' AS active
FROM listings
QUALIFY label = max(label) OVER (PARTITION BY uprn)
