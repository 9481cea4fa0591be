-- Postcodes open to subsidy, each labelled with the first that a chain of hops of up to a kilometre reaches.
WITH RECURSIVE white AS MATERIALIZED (
    SELECT postcode, easting, northing, count(*) AS white_premises
    FROM $current_2025 JOIN $postcode_positions USING (postcode)
    WHERE subsidy_control_status = 'Gigabit White' AND isfinite(easting + northing)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.postcode, b.postcode AS neighbour
    FROM white a JOIN white b ON b.easting BETWEEN a.easting - 1000 AND a.easting + 1000
    WHERE (a.easting - b.easting) ** 2 + (a.northing - b.northing) ** 2 <= 1000 ** 2
), reached AS (
    SELECT postcode, postcode AS origin FROM white
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (postcode) WHERE origin < neighbour
)
SELECT postcode, white_premises, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_postcodes,
    (sum(white_premises) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_premises
FROM white JOIN (SELECT postcode, min(origin) AS cluster_id FROM reached GROUP BY postcode) USING (postcode)
