-- The strongest operator in each driven square.
SELECT plan_no, first(operator ORDER BY level DESC, operator) FILTER (level NOT NULL) AS best_operator,
    max(level) AS best_rsrp, count(level)::INT AS operators_measured,
    (count(*) FILTER (level >= -105))::INT AS operators_good,
    CASE operators_good WHEN 4 THEN 'full' WHEN 0 THEN 'none' ELSE 'partial' END AS coverage
FROM $square_levels
GROUP BY plan_no
