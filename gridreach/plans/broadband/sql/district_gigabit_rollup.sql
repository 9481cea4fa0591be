-- Gigabit coverage by district, by authority and overall.
SELECT CASE grouping(cauthnm, ladcd) WHEN 0 THEN 'district' WHEN 1 THEN 'authority' ELSE 'all' END AS level,
    cauthnm, ladcd, count(*) AS premises, count(DISTINCT postcode) AS postcodes,
    count(*) FILTER (subsidy_control_status = 'Gigabit White') AS white,
    coalesce(avg(100 * current_gigabit::INT), 'NaN') AS current_gigabit_prop,
    coalesce(avg(100 * future_gigabit::INT), 'NaN') AS future_gigabit_prop
FROM (SELECT *, local_authority_district_ons_code AS ladcd FROM $current_2025)
LEFT JOIN districts USING (ladcd)
GROUP BY ROLLUP (cauthnm, ladcd)
