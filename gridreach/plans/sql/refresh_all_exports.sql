-- The rows and distinct places of each published dataset.
SELECT 'grid_median_signal' AS dataset, count(*) AS row_count, count(DISTINCT plan_no) AS distinct_places
FROM $grid_median_signal
UNION ALL SELECT 'postcode_gigabit_2024', count(*), count(DISTINCT postcode) FROM $postcode_gigabit_2024
UNION ALL SELECT 'postcode_gigabit_2025', count(*), count(DISTINCT postcode) FROM $postcode_gigabit_2025
UNION ALL SELECT 'subsidy_postcode_export', count(*), count(DISTINCT pcds) FROM $subsidy_postcode_export
UNION ALL SELECT 'fixed_coverage_export', count(*), count(DISTINCT pcds) FROM $fixed_coverage_export
