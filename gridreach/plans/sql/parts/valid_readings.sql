-- Positioned readings with a real month or none, and with levels that are finite numbers or plain decimal text.
SELECT source_file, rnum, delivered_at, latitude, longitude, easting, northing, COLUMNS('^(pci|arfcn)_'),
    latitude BETWEEN 51.27 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252 AS in_region,
    IF(regexp_full_match(month_year, '\d{4}-\d\d-\d\d'), TRY_CAST(month_year AS DATE), NULL) AS month,
    CASE WHEN IF(
        typeof(COLUMNS('^(rssi|sinr|rsr.)_')) = 'VARCHAR',
        regexp_full_match(COLUMNS('^(rssi|sinr|rsr.)_')::VARCHAR, '-?\d+(\.\d+)?'),
        isfinite(TRY_CAST(COLUMNS('^(rssi|sinr|rsr.)_') AS DOUBLE))
    ) THEN TRY_CAST(COLUMNS('^(rssi|sinr|rsr.)_') AS DOUBLE) END
FROM $positioned_readings
