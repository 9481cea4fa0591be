-- What the standard cleaning rule does with the values of each text measure.
WITH classed AS (
    SELECT column_name, CASE
        WHEN text IS NULL THEN 'null'
        WHEN regexp_full_match(text, '-\d+(\.\d+)?') THEN 'negative'
        WHEN regexp_matches(text, '-|n\.a\.|/|[A-Z]') THEN 'junk'
        WHEN regexp_full_match(text, 'nan|\+?\d+(\.\d+)?(e\+?\d+)?') THEN 'kept'
        ELSE 'unreadable'
    END AS class
    FROM signal_readings UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS('^((sinr|rsr.)_top1_(3uk|o2|vf)|m.c_top1_(3uk|o2)|add_plmn|nr_mode)'))
    )
)
SELECT column_name,
    count(*) FILTER (class = 'null') AS null_values,
    count(*) FILTER (class = 'negative') AS lost_negatives,
    count(*) FILTER (class = 'junk') AS junk_values,
    count(*) FILTER (class = 'kept') AS kept_values,
    count(*) FILTER (class = 'unreadable') AS unreadable_values
FROM classed
GROUP BY column_name
