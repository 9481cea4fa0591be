-- Each operator's rsrp by square and year, against the last earlier year with a value.
WITH years AS (
    SELECT plan_no, operator, year(month)::INT AS year, count(*) AS measured, round(median(rsrp), 3) AS median_rsrp
    FROM $operator_readings
    WHERE plan_no NOT NULL AND month NOT NULL AND rsrp NOT NULL
    GROUP BY ALL
)
SELECT this.*, earlier.year AS previous_year, round(this.median_rsrp - earlier.median_rsrp, 3) AS change_db
FROM years this
ASOF LEFT JOIN years earlier
    ON earlier.plan_no = this.plan_no AND earlier.operator = this.operator AND earlier.year < this.year
