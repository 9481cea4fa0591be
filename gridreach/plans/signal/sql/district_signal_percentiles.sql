-- Percentiles of rsrp in each district, by casting a ray from every position across every edge.
WITH RECURSIVE walk AS (
    -- Steps through the hex text. The part at "at" is a geometry header if no rings are left, and else a ring.
    SELECT ladcd, shape, 1 AS "at", 0::BIGINT AS rings_left, false AS little, '' AS ring FROM districts
    UNION ALL
    SELECT ladcd, shape, "at" + IF(rings_left = 0, 18, 8 + 32 * parts)::INT,
        IF(rings_left > 0, rings_left - 1, IF(contains(substr(shape, "at" + 2, 8), '3'), parts, 0)),
        now_little, IF(rings_left > 0, substr(shape, "at" + 8, 32 * parts), '')
    FROM (
        SELECT *, IF(rings_left = 0, substr(shape, "at", 2) = '01', little) AS now_little,
            substr(shape, "at" + IF(rings_left = 0, 10, 0), 8) AS n,
            ('0x' || IF(now_little, n[7:8] || n[5:6] || n[3:4] || n[1:2], n))::BIGINT AS parts
        FROM walk
        WHERE "at" < length(shape)
    )
), rings AS (
    SELECT ladcd, [
        unhex(IF(little, array_to_string(list_reverse(regexp_extract_all(bytes, '..')), ''), bytes))::BIT::DOUBLE
        FOR bytes IN regexp_extract_all(ring, '.{16}')
    ] AS n
    FROM walk
), edges AS MATERIALIZED (
    SELECT ladcd, unnest(n[1:-3:2]) AS x1, unnest(n[2:-3:2]) AS y1, unnest(n[3:-1:2]) AS x2, unnest(n[4:-1:2]) AS y2
    FROM rings
), inside AS (
    SELECT ladcd, x AS longitude, y AS latitude
    FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM signal_readings WHERE isfinite(longitude + latitude))
    JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ladcd, x, y
    HAVING count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
        AND NOT bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT ladcd, operator, count(rnum) AS readings, count(rsrp) AS measured,
    quantile_cont(rsrp, 0.1) AS p10, quantile_cont(rsrp, 0.5) AS p50, quantile_cont(rsrp, 0.9) AS p90
FROM (SELECT ladcd, unnest(['3uk', 'ee', 'o2', 'vf']) AS operator FROM districts)
LEFT JOIN (SELECT * FROM inside JOIN $operator_readings USING (longitude, latitude)) USING (ladcd, operator)
GROUP BY ladcd, operator
