-- The readings by UTC week of delivery.
SELECT date_trunc('week', day)::DATE AS week_start, count(*) AS readings, count(*) FILTER (in_region) AS in_region,
    count(*) - count(month) AS undated, count(*) FILTER (day - month > 90) AS late
FROM (SELECT *, make_timestamp(epoch_us(delivered_at))::DATE AS day FROM $valid_readings)
GROUP BY week_start
