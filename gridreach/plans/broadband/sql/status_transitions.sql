-- The moves between subsidy statuses in each district.
SELECT b.local_authority_district_ons_code AS district_code, a.subsidy_control_status AS status_2024,
    b.subsidy_control_status AS status_2025, count(*) AS premises,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY district_code, status_2024) AS share_pct,
    count(*) FILTER (a.current_gigabit = false AND b.current_gigabit = true) AS gained_gigabit
FROM $current_2024 a JOIN $current_2025 b USING (uprn)
GROUP BY district_code, status_2024, status_2025
