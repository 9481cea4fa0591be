-- Placed readings, once for each operator.
SELECT source_file, rnum, delivered_at, latitude, longitude, easting, northing, in_region, month, plan_no, xmin, ymin,
    unnest(['3uk', 'ee', 'o2', 'vf']) AS operator,
    unnest(list_value(*COLUMNS('^pci_'))) AS pci,
    unnest(list_value(*COLUMNS('^arfcn_'))) AS arfcn,
    unnest(list_value(*COLUMNS('^rssi_'))) AS rssi,
    unnest(list_value(*COLUMNS('^sinr_'))) AS sinr,
    unnest(list_value(*COLUMNS('^rsrp_'))) AS rsrp,
    unnest(list_value(*COLUMNS('^rsrq_'))) AS rsrq
FROM $placed_readings
