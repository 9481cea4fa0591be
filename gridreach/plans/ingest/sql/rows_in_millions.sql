-- The rows of each file and of all.
SELECT source_file, count(*) AS row_count, ((count(*) + 500000) // 1000000)::DOUBLE AS rows_million
FROM signal_readings
GROUP BY ROLLUP (source_file)
