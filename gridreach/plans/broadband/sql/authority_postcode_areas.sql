-- The first two characters of the combined authority's postcodes.
SELECT left(pcds, 2) AS prefix FROM $authority_postcode_lookup GROUP BY prefix
