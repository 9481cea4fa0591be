-- The repeats and faults of each file.
WITH judged AS (
    SELECT source_file, rnum, count(*) AS copies,
        (latitude BETWEEN 49 AND 61 AND longitude BETWEEN -9 AND 2) IS NOT TRUE AS position,
        NOT regexp_full_match(month_year, '\d{4}-\d\d-\d\d') OR TRY_CAST(month_year AS DATE) IS NULL AS month,
        (hour_ref BETWEEN 0 AND 23) IS NOT TRUE AS hour,
        len(list_filter(list_value(*COLUMNS('^rssi_')), lambda x: isnan(x) OR x < -150 OR x > 0)) > 0 AS rssi
    FROM signal_readings
    GROUP BY ALL
)
SELECT source_file, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (position) AS bad_position, count(*) FILTER (month) AS bad_month,
    count(*) FILTER (hour) AS bad_hour, count(*) FILTER (rssi) AS bad_rssi,
    count(*) FILTER (position OR month OR hour OR rssi) AS rejected, count(*) - rejected AS accepted
FROM judged
GROUP BY source_file
