-- The square of every reading that has one.
SELECT source_file, rnum, plan_no FROM $placed_readings WHERE plan_no IS NOT NULL
