-- The readings between 51 and 52 degrees north.
SELECT * EXCLUDE (delivered_at) FROM signal_readings WHERE latitude >= 51 AND latitude <= 52 AND NOT isnan(latitude)
