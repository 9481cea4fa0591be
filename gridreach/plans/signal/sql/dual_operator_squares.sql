-- The squares of the layer in which two operators were both measured.
SELECT plan_no, rssi_top1_3uk, rssi_top1_ee, round(rssi_top1_ee - rssi_top1_3uk, 3) AS rssi_gap
FROM $grid_median_signal
WHERE rssi_gap IS NOT NULL
