-- Every postcode of the mapping database with the easting and northing of its WKB point.
WITH decoded AS (
    SELECT postcode, regexp_extract(hex(shape), '^(?:0101000000|0000000001)(.{32})$', 1) AS body, [
        unhex(IF(hex(shape)[2] = '0', b, array_to_string(list_reverse(regexp_extract_all(b, '..')), '')))::BIT::DOUBLE
        FOR b IN regexp_extract_all(body, '.{16}')
    ] AS numbers
    FROM postcode_points
)
SELECT postcode, numbers[1] AS easting, numbers[2] AS northing FROM decoded
