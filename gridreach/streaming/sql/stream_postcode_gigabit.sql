-- Each postcode's figures over the current premises.
SELECT postcode, count(*) AS premises, count(*) FILTER (subsidy_control_status = 'Gigabit White') AS gigabit_white,
    count(*) FILTER (current_gigabit) AS current_gigabit_count,
    coalesce(avg(100 * current_gigabit::INT), 'NaN') AS current_gigabit_prop
FROM $current_2025
WHERE postcode IS NOT NULL
GROUP BY postcode
