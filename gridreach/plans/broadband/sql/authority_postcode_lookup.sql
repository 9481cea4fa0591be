-- The combined authority's postcodes.
SELECT pcds, lat, lon, oslaua, ladnm
FROM districts JOIN postcode_directory ON ladcd = oslaua AND cauthnm = 'West of England'
