-- Each operator's rsrp in the region by month, against the calendar month before.
WITH months AS (
    SELECT date_trunc('month', month)::DATE AS month, operator, count(*) AS readings, count(rsrp) AS measured,
        100 * count(*) FILTER (rsrp >= -105) / count(*) AS good_pct, round(median(rsrp), 3) AS median_rsrp
    FROM $operator_readings
    WHERE in_region AND month IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, round(this.median_rsrp - earlier.median_rsrp, 3) AS change_db
FROM months this
LEFT JOIN months earlier ON earlier.operator = this.operator AND earlier.month = this.month - INTERVAL 1 MONTH
