-- Premises by status for each postcode, district and lot of the authority.
SELECT pcds, lat, lon, oslaua, ladnm, postcode, local_authority_district, lot_name,
    count(uprn) FILTER (subsidy_control_status = 'Gigabit Grey/Black') AS gigabit_gb,
    count(uprn) FILTER (subsidy_control_status = 'Gigabit Under Review') AS gigabit_ur,
    count(uprn) FILTER (subsidy_control_status = 'Gigabit White') AS gigabit_white,
    format('{{{}, {}}}', lat, lon) AS geo_point_2d
FROM subsidy_premises JOIN $authority_postcode_lookup ON postcode = pcds
GROUP BY ALL
