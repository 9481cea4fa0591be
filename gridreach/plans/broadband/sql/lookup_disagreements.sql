-- The problems of each postcode between the two lookups.
WITH compared AS (
    SELECT *, least(a.lat, b.lat) >= 49 AND greatest(a.lat, b.lat) <= 61
        AND least(a.lon, b.lon) >= -9 AND greatest(a.lon, b.lon) <= 2
        AND a.lat + a.lon + b.lat + b.lon IS NOT NULL AS located,
        sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2 AS haversine
    FROM postcode_points a FULL JOIN postcode_directory b ON postcode = pcds
)
SELECT coalesce(postcode, pcds) AS postcode, CASE
    WHEN pcds IS NULL THEN ['only_points']
    WHEN postcode IS NULL THEN ['only_directory']
    ELSE IF(admin_district_code IS DISTINCT FROM oslaua, ['district'], []) || CASE
        WHEN NOT located THEN ['unlocated']
        WHEN 2 * 6371008.8 * asin(sqrt(haversine)) > 100 THEN ['position']
        ELSE []
    END
END AS problems, admin_district_code AS points_district, oslaua AS directory_district
FROM compared
WHERE len(problems) > 0
