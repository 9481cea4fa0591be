-- The four districts' postcodes with their point text.
SELECT postcode, admin_district_code AS ladcd, format('{{{}, {}}}', lat, lon) AS geo_point_2d
FROM postcode_points
WHERE regexp_full_match(admin_district_code, 'E0600002[2-5]')
