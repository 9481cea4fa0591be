-- Statistics of each operator's rsrp in each square, and the value delivered last.
SELECT plan_no, operator, count(*) AS measured, avg(rsrp) AS mean_rsrp, min(rsrp) AS min_rsrp, max(rsrp) AS max_rsrp,
    last(rsrp ORDER BY delivered_at, source_file, rnum) AS latest_rsrp, max(delivered_at) AS latest_delivered_at
FROM $operator_readings
WHERE plan_no NOT NULL AND rsrp NOT NULL
GROUP BY plan_no, operator
