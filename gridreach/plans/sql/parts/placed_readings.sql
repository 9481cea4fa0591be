-- Valid readings with the square that strictly contains them, if any.
SELECT r.*, plan_no, xmin, ymin, xmax, ymax
FROM $valid_readings r
LEFT JOIN $decoded_squares
    ON xmin = floor(easting / 1000) * 1000 AND ymin = floor(northing / 1000) * 1000
    AND easting > xmin AND easting < xmax AND northing > ymin AND northing < ymax
