-- Median rssi and sinr in each square of the region.
SELECT plan_no, quantile_cont(COLUMNS('^(rssi|sinr)_'), 0.5), xmin, ymin, xmax, ymax
FROM $placed_readings
WHERE in_region AND starts_with(plan_no, 'ST')
GROUP BY plan_no, xmin, ymin, xmax, ymax
