-- Each combined authority's box and the readings in it.
WITH boxes AS (
    SELECT cauthnm, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
    FROM districts JOIN postcode_directory ON ladcd = oslaua
    WHERE cauthnm IS NOT NULL AND lat BETWEEN 49 AND 61 AND lon BETWEEN -9 AND 2
    GROUP BY cauthnm
)
SELECT boxes.*, count(rnum) AS readings, count(DISTINCT source_file) AS source_files
FROM boxes
LEFT JOIN signal_readings ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon
GROUP BY ALL
