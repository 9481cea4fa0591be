-- The published per-postcode dataset of the 2024-09 release.
WITH premises AS (
    SELECT *, local_authority_district_ons_code AS district
    FROM premises_2024
    WHERE regexp_full_match(district, 'E0600002[2-5]')
), figures AS (
    SELECT postcode, max(gis_final_coverage_date) AS max_date, min(gis_final_coverage_date) AS min_date,
        coalesce(avg(100 * current_gigabit::INT), 'NaN') AS current_gigabit_prop,
        count(*) FILTER (current_gigabit) AS current_gigabit_count,
        coalesce(avg(100 * future_gigabit::INT), 'NaN') AS future_gigabit_prop,
        count(*) FILTER (future_gigabit) AS future_gigabit_count,
        coalesce(avg(100 * bduk_gis::INT), 'NaN') AS bduk_gis_prop,
        count(*) FILTER (bduk_gis) AS bduk_gis_count,
        coalesce(avg(100 * bduk_vouchers::INT), 'NaN') AS bduk_vouchers_prop,
        count(*) FILTER (bduk_vouchers) AS bduk_vouchers_count,
        coalesce(avg(100 * bduk_hubs::INT), 'NaN') AS bduk_hubs_prop,
        count(*) FILTER (bduk_hubs) AS bduk_hubs_count,
        coalesce(string_agg(DISTINCT supplier, chr(10) ORDER BY supplier), '') AS suppliers,
        coalesce(string_agg(DISTINCT contract_name, chr(10) ORDER BY contract_name), '') AS contracts
    FROM premises
    GROUP BY postcode, district
), statuses AS (
    SELECT postcode, local_authority_district_ons,
        count(*) FILTER (subsidy_control_status = 'Gigabit Grey/Black') AS gigabit_gb,
        count(*) FILTER (subsidy_control_status = 'Gigabit Under Review') AS gigabit_ur,
        count(*) FILTER (subsidy_control_status = 'Gigabit White') AS gigabit_white
    FROM premises
    GROUP BY postcode, district, local_authority_district_ons
)
SELECT * FROM figures NATURAL JOIN $postcode_point_lookup NATURAL JOIN statuses
