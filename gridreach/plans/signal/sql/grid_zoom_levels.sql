-- The pooled median rssi at four cell sizes.
SELECT cell_size, floor(easting / cell_size)::BIGINT * cell_size AS xmin,
    floor(northing / cell_size)::BIGINT * cell_size AS ymin,
    count(*) FILTER (operator = 'ee') AS readings, count(rssi) AS rssi_values, median(rssi) AS median_rssi
FROM (SELECT easting, northing, operator, rssi, unnest([100, 1000, 10000, 100000]) AS cell_size FROM $operator_readings)
WHERE easting IS NOT NULL
GROUP BY ALL
