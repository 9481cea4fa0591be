-- Every grid square with the coordinates of its ring and its bounds.
WITH decoded AS (
    SELECT plan_no, [
        unhex(IF(shape[2] = '0', b, array_to_string(list_reverse(regexp_extract_all(b, '..')), '')))::BIT::DOUBLE
        FOR b IN regexp_extract_all(shape[27:], '.{16}')
    ] AS numbers
    FROM grid_1km
)
SELECT plan_no, numbers[1:-1:2] AS xs, numbers[2:-1:2] AS ys,
    list_min(xs) AS xmin, list_min(ys) AS ymin, list_max(xs) AS xmax, list_max(ys) AS ymax
FROM decoded
