-- The columns and row counts of the stored tables.
WITH described AS (
    SELECT 'signal_readings' AS table_name, (SELECT count(*) FROM signal_readings) AS table_rows, list(c) AS columns
    FROM (DESCRIBE signal_readings) c
    UNION ALL
    SELECT 'premises_2024', (SELECT count(*) FROM premises_2024), list(c) FROM (DESCRIBE premises_2024) c
    UNION ALL
    SELECT 'premises_2025', (SELECT count(*) FROM premises_2025), list(c) FROM (DESCRIBE premises_2025) c
    UNION ALL
    SELECT 'subsidy_premises', (SELECT count(*) FROM subsidy_premises), list(c) FROM (DESCRIBE subsidy_premises) c
    UNION ALL
    SELECT 'postcode_points', (SELECT count(*) FROM postcode_points), list(c) FROM (DESCRIBE postcode_points) c
    UNION ALL
    SELECT 'postcode_directory', (SELECT count(*) FROM postcode_directory), list(c) FROM (DESCRIBE postcode_directory) c
    UNION ALL
    SELECT 'grid_1km', (SELECT count(*) FROM grid_1km), list(c) FROM (DESCRIBE grid_1km) c
    UNION ALL
    SELECT 'districts', (SELECT count(*) FROM districts), list(c) FROM (DESCRIBE districts) c
), listed AS (
    SELECT table_name, table_rows, unnest(columns) AS c, generate_subscripts(columns, 1) AS position FROM described
)
SELECT table_name, c.column_name, position::INT AS position,
    CASE c.column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BLOB' THEN 'binary'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(c.column_type)
    END AS column_type,
    table_rows, contains(table_name, 'code') AS matches_pattern
FROM listed
