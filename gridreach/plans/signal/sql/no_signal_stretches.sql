-- The runs of nearby readings in which an operator is silent.
WITH numbered AS (
    SELECT *, (was_silent AND metres <= 1000) IS NOT TRUE AS starts,
        sum(starts::INT) OVER (PARTITION BY source_file, operator ORDER BY rnum) AS stretch
    FROM $drive_steps
    WHERE silent
)
SELECT source_file, operator, min(rnum) AS first_rnum, max(rnum) AS last_rnum, count(*) AS readings,
    sum(IF(starts, 0, metres)) AS length_m
FROM numbered
GROUP BY source_file, operator, stretch
