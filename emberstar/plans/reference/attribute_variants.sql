-- Folded attribute values delivered in two or more spellings, with row counts.
WITH v AS (UNPIVOT (SELECT battalion, station_area, neighborhood_district, city, zipcode FROM incident_extract)
           ON battalion, station_area, neighborhood_district, city, zipcode INTO NAME "column" VALUE value),
c AS (SELECT "column", value, COUNT(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", upper(regexp_replace(regexp_replace(value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[\s\p{Z}\x{85}]+', ' ', 'g')) AS folded, list_sort(list(value)) AS variants, CAST(SUM(n) AS BIGINT) AS rows
FROM c GROUP BY 1, 2 HAVING COUNT(*) >= 2
