-- The coverage records of the authority's postcodes, from the files of its four areas.
SELECT * EXCLUDE (file_name, line_no), format('{{{}, {}}}', lat, lon) AS geo_point_2d
FROM $authority_postcode_lookup
JOIN $coverage_union_by_name ON postcode_space = pcds
WHERE regexp_full_match(file_name, '.*_(BA|BS|GL|SN)\.csv')
