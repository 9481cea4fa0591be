-- Median rssi by nearest postcode. No postcode within a kilometre is more than 0.01 degrees of latitude away.
WITH readings AS MATERIALIZED (
    SELECT * FROM $valid_readings WHERE easting IS NOT NULL
), nearest AS (
    SELECT DISTINCT ON (latitude, longitude) latitude, longitude, postcode, 2 * 6371008.8 * asin(sqrt(
        sin(radians(lat - latitude) / 2) ** 2
        + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2
    )) AS metres
    FROM (SELECT DISTINCT latitude, longitude FROM readings)
    JOIN postcode_points ON lat BETWEEN latitude - 0.01 AND latitude + 0.01
    WHERE lat BETWEEN 49 AND 61 AND lon BETWEEN -9 AND 2
    ORDER BY metres, postcode
)
SELECT postcode, count(*) AS readings, avg(metres) AS mean_distance_m, quantile_cont(COLUMNS('^rssi_'), 0.5)
FROM readings JOIN nearest USING (latitude, longitude)
WHERE metres <= 1000
GROUP BY postcode
