-- Pooled median rssi in driven squares, spread five steps over shared edges.
WITH RECURSIVE squares AS MATERIALIZED (
    SELECT plan_no, xmin, ymin FROM $decoded_squares
), edges AS MATERIALIZED (
    SELECT beside.plan_no, squares.plan_no AS neighbour
    FROM (
        SELECT plan_no, xmin + unnest([1000, -1000, 0, 0]) AS xmin, ymin + unnest([0, 0, 1000, -1000]) AS ymin
        FROM squares
    ) beside JOIN squares USING (xmin, ymin)
), filled (plan_no, rssi, fill_round) USING KEY (plan_no) AS (
    SELECT plan_no, median(rssi), 0 FROM $operator_readings WHERE plan_no NOT NULL AND rssi NOT NULL GROUP BY plan_no
    UNION ALL
    SELECT neighbour, avg(rssi), fill_round + 1
    FROM filled JOIN edges USING (plan_no)
    WHERE fill_round < 5 AND neighbour NOT IN (SELECT plan_no FROM recurring.filled)
    GROUP BY neighbour, fill_round
)
SELECT * FROM filled
