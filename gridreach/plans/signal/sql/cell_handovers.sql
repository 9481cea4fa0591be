-- The changes of cell id between readings at most a kilometre apart.
SELECT operator, previous_pci AS from_pci, pci AS to_pci,
    count(*) AS handovers, count(DISTINCT source_file) AS source_files
FROM $drive_steps
WHERE metres <= 1000 AND pci != previous_pci
GROUP BY ALL
