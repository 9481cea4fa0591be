-- The bounds and months of each file.
SELECT source_file, count(*) AS readings, count(easting) AS located,
    min(latitude) FILTER (easting NOT NULL) AS min_lat, max(latitude) FILTER (easting NOT NULL) AS max_lat,
    min(longitude) FILTER (easting NOT NULL) AS min_lon, max(longitude) FILTER (easting NOT NULL) AS max_lon,
    min(month) AS first_month, max(month) AS last_month, count(*) FILTER (in_region) AS in_region,
    (min_lat <= 51.9 AND max_lat >= 51.27 AND min_lon <= -2.252 AND max_lon >= -3.021) IS TRUE AS overlaps_region
FROM $valid_readings
GROUP BY source_file
