-- Each distinct located reading and operator, with the one before it in its file and the metres between them.
WITH readings AS (
    SELECT DISTINCT source_file, rnum, radians(latitude) AS p, radians(longitude) AS l,
        unnest(['3uk', 'ee', 'o2', 'vf']) AS operator,
        unnest(list_value(*COLUMNS('^pci_'))) AS pci,
        unnest(list_value(*COLUMNS('^rssi_'))) AS rssi
    FROM signal_readings
    WHERE latitude BETWEEN 49 AND 61 AND longitude BETWEEN -9 AND 2
)
SELECT source_file, rnum, operator, pci, lag(pci) OVER drive AS previous_pci,
    pci IS NULL AND rssi IS NULL AS silent, lag(pci IS NULL AND rssi IS NULL) OVER drive AS was_silent,
    2 * 6371008.8 * asin(sqrt(
        sin((p - lag(p) OVER drive) / 2) ** 2 + cos(p) * cos(lag(p) OVER drive) * sin((l - lag(l) OVER drive) / 2) ** 2
    )) AS metres
FROM readings
WINDOW drive AS (PARTITION BY source_file, operator ORDER BY rnum)
