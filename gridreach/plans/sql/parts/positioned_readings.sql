-- Every reading with its national grid easting and northing, by the textbook iteration and series.
WITH angles AS (
    SELECT r AS reading,
        IF(latitude BETWEEN 49 AND 61 AND longitude BETWEEN -9 AND 2, radians(latitude), NULL) AS p,
        IF(p IS NULL, NULL, radians(longitude)) AS l
    FROM signal_readings r
), cartesian AS (
    SELECT reading, 6378137 / sqrt(1 - 6.6943799901413165e-3 * sin(p) ** 2) AS nu,
        nu * cos(p) * cos(l) AS x, nu * cos(p) * sin(l) AS y, nu * (1 - 6.6943799901413165e-3) * sin(p) AS z,
        radians(-0.1502 / 3600) AS rx, radians(-0.2470 / 3600) AS ry, radians(-0.8421 / 3600) AS rz
    FROM angles
), shifted AS (
    SELECT reading, 6377563.396e0 AS a, 6356256.909e0 AS b, 0.9996012717e0 AS f0, 1 - (b / a) ** 2 AS e2,
        -446.448 + 1.0000204894 * x - rz * y + ry * z AS x2,
        125.157 + rz * x + 1.0000204894 * y - rx * z AS y2,
        -542.060 - ry * x + rx * y + 1.0000204894 * z AS z2
    FROM cartesian
), guess0 AS (
    SELECT *, sqrt(x2 * x2 + y2 * y2) AS q, atan2(z2, q * (1 - e2)) AS p0 FROM shifted
), guess1 AS (
    SELECT *, atan2(z2 + e2 * a * sin(p0) / sqrt(1 - e2 * sin(p0) ** 2), q) AS p1 FROM guess0
), guess2 AS (
    SELECT *, atan2(z2 + e2 * a * sin(p1) / sqrt(1 - e2 * sin(p1) ** 2), q) AS p2 FROM guess1
), geodetic AS (
    SELECT *, atan2(z2 + e2 * a * sin(p2) / sqrt(1 - e2 * sin(p2) ** 2), q) AS phi FROM guess2
), terms AS (
    SELECT *, sin(phi) AS s, cos(phi) AS c, tan(phi) ** 2 AS t2, (a - b) / (a + b) AS n,
        phi - radians(49) AS less, phi + radians(49) AS more, atan2(y2, x2) - radians(-2) AS dl,
        a * f0 / sqrt(1 - e2 * s * s) AS v, v / (a * f0 * (1 - e2) / (1 - e2 * s * s) ** 1.5) - 1 AS eta2
    FROM geodetic
)
SELECT reading.*,
    400000 + v * c * dl + v / 6 * c ** 3 * (1 + eta2 - t2) * dl ** 3
        + v / 120 * c ** 5 * (5 - 18 * t2 + t2 * t2 + 14 * eta2 - 58 * t2 * eta2) * dl ** 5 AS easting,
    -100000 + b * f0 * ((1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * less
            - (3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * sin(less) * cos(more)
            + 15 / 8 * (n ** 2 + n ** 3) * sin(2 * less) * cos(2 * more)
            - 35 / 24 * n ** 3 * sin(3 * less) * cos(3 * more))
        + v / 2 * s * c * dl ** 2 + v / 24 * s * c ** 3 * (5 - t2 + 9 * eta2) * dl ** 4
        + v / 720 * s * c ** 5 * (61 - 58 * t2 + t2 * t2) * dl ** 6 AS northing
FROM terms
