-- The region's readings with their point as WKB and as text.
SELECT source_file, rnum, latitude, longitude,
    '0101000000' || array_to_string(
        list_reverse(regexp_extract_all(hex(latitude::BIT::BLOB) || hex(longitude::BIT::BLOB), '..')), ''
    ) AS geom_hex,
    regexp_replace(concat('POINT (', longitude, ' ', latitude, ')'), '\.0\b', '', 'g') AS geom_wkt
FROM $valid_readings
WHERE in_region
