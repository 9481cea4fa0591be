-- The cell ids heard for each operator.
SELECT DISTINCT operator, pci FROM $operator_readings WHERE pci IS NOT NULL
