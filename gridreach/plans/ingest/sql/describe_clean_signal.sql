-- Exact statistics of every numeric column after standard cleaning.
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (source_file, month_year))::DOUBLE FROM $clean_signal_columns
), stacked AS (
    SELECT column_name, raw, IF(isfinite(raw), raw, NULL) AS x
    FROM numbers UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
), totals AS (
    SELECT column_name, count(x) AS value_count, count(*) - count(raw) AS null_count,
        count(raw) - count(x) AS nonfinite_count, avg(x) AS mean, stddev_samp(x) AS std,
        list(x ORDER BY x) FILTER (x NOT NULL) AS sorted
    FROM stacked
    GROUP BY column_name
)
SELECT * EXCLUDE (sorted), sorted[1] AS min_value,
    sorted[1 + (value_count - 1 + 2) // 4] AS q25,
    sorted[1 + (2 * (value_count - 1) + 2) // 4] AS q50,
    sorted[1 + (3 * (value_count - 1) + 2) // 4] AS q75,
    sorted[-1] AS max_value
FROM totals
