-- The runs of readings that are each at most a kilometre from the one before.
WITH numbered AS (
    SELECT *, (metres <= 1000) IS NOT TRUE AS starts,
        sum(starts::INT) OVER (PARTITION BY source_file ORDER BY rnum) AS drive
    FROM (SELECT DISTINCT source_file, rnum, metres FROM $drive_steps)
)
SELECT source_file, min(rnum) AS first_rnum, max(rnum) AS last_rnum, count(*) AS readings,
    sum(IF(starts, 0, metres)) AS length_m
FROM numbered
GROUP BY source_file, drive
