-- The squares of the home tile with their rings as text.
SELECT plan_no, xmin, ymin, xmax, ymax,
    'POLYGON ((' || array_to_string([concat(p[1]::BIGINT, ' ', p[2]::BIGINT) FOR p IN list_zip(xs, ys)], ', ') || '))'
        AS geom_wkt
FROM $decoded_squares
WHERE starts_with(plan_no, 'ST')
