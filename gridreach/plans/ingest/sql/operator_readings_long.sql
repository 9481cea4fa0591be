-- One row per distinct reading and operator with a valid level.
SELECT DISTINCT source_file, rnum, operator, month, latitude, longitude, pci, arfcn, rssi, sinr, rsrp, rsrq
FROM $operator_readings
WHERE coalesce(rssi, sinr, rsrp, rsrq) IS NOT NULL
