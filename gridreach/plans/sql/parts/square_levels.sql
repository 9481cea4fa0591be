-- Each operator's median rsrp in each driven square.
SELECT plan_no, xmin, ymin, operator, round(median(rsrp), 3) AS level
FROM $operator_readings
WHERE plan_no IS NOT NULL
GROUP BY ALL
