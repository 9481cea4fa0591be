-- The count of every status of the release in each postcode of the four districts.
WITH grouped AS (
    SELECT postcode, local_authority_district_ons_code, local_authority_district_ons,
        histogram(subsidy_control_status) AS found
    FROM premises_2025
    WHERE regexp_full_match(local_authority_district_ons_code, 'E0600002[2-5]')
    GROUP BY ALL
)
SELECT * EXCLUDE (found), [coalesce(found[status], 0)::BIGINT FOR status IN statuses] AS counts
FROM (
    SELECT *, (SELECT list_sort(list_distinct(list(subsidy_control_status))) FROM premises_2025) AS statuses
    FROM grouped
)
