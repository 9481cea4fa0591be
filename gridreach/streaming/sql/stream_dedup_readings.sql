-- The distinct readings.
SELECT DISTINCT * FROM signal_readings
