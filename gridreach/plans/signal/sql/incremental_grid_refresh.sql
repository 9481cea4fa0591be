-- The layer's medians over all deliveries at once.
SELECT plan_no, count(*) AS readings, year(make_timestamp(epoch_us(max(delivered_at))))::INT AS last_batch,
    quantile_cont(COLUMNS('^(rssi|sinr)_'), 0.5)
FROM $placed_readings
WHERE in_region AND starts_with(plan_no, 'ST')
GROUP BY plan_no
