-- Weak squares, each labelled with the first square that a chain of touching weak squares reaches.
WITH RECURSIVE weak AS MATERIALIZED (
    SELECT * FROM $square_levels WHERE level < -105
), links AS MATERIALIZED (
    SELECT operator, a.plan_no, b.plan_no AS neighbour
    FROM weak a JOIN weak b USING (operator)
    WHERE abs(a.xmin - b.xmin) <= 1000 AND abs(a.ymin - b.ymin) <= 1000
), reached AS (
    SELECT operator, plan_no, plan_no AS origin FROM weak
    UNION
    SELECT operator, neighbour, origin FROM reached JOIN links USING (operator, plan_no) WHERE origin < neighbour
)
SELECT operator, plan_no, min(origin) AS patch_id, count(*) OVER (PARTITION BY operator, min(origin)) AS patch_squares
FROM reached
GROUP BY operator, plan_no
