-- Every reading's national grid position.
SELECT source_file, rnum, latitude, longitude, easting, northing FROM $positioned_readings
