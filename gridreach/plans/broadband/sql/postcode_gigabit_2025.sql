-- The published per-postcode dataset of the 2025-01 release.
WITH premises AS (
    SELECT COLUMNS('date$|gigabit$|^bduk_[a-z]+$'),
        nullif(COLUMNS('^postcode$|.*(?:_ons|status|supplier|_name)$'), '') AS "\0",
        local_authority_district_ons_code AS district
    FROM premises_2025
    WHERE regexp_full_match(district, 'E0600002[2-5]')
), figures AS (
    SELECT postcode, max(bduk_gis_final_coverage_date) AS max_date, min(bduk_gis_final_coverage_date) AS min_date,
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
        coalesce(string_agg(DISTINCT bduk_gis_supplier, chr(10) ORDER BY bduk_gis_supplier), '') AS gis_suppliers,
        coalesce(string_agg(DISTINCT bduk_gis_contract_name, chr(10) ORDER BY bduk_gis_contract_name), '')
            AS gis_contracts,
        coalesce(string_agg(DISTINCT bduk_vouchers_supplier, chr(10) ORDER BY bduk_vouchers_supplier), '')
            AS vouchers_suppliers,
        coalesce(string_agg(DISTINCT bduk_vouchers_contract_name, chr(10) ORDER BY bduk_vouchers_contract_name), '')
            AS vouchers_contracts,
        coalesce(string_agg(DISTINCT bduk_superfast_supplier, chr(10) ORDER BY bduk_superfast_supplier), '')
            AS superfast_suppliers,
        coalesce(string_agg(DISTINCT bduk_superfast_contract_name, chr(10) ORDER BY bduk_superfast_contract_name), '')
            AS superfast_contracts,
        coalesce(string_agg(DISTINCT bduk_hubs_supplier, chr(10) ORDER BY bduk_hubs_supplier), '') AS hubs_suppliers,
        coalesce(string_agg(DISTINCT bduk_hubs_contract_name, chr(10) ORDER BY bduk_hubs_contract_name), '')
            AS hubs_contracts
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
