-- Hash keys that stand for two or more distinct attribute tuples.
WITH b AS (SELECT battalion, station_area, COUNT(*) AS n FROM incident_extract GROUP BY ALL),
d AS (SELECT neighborhood_district, city, zipcode, COUNT(*) AS n FROM incident_extract GROUP BY ALL)
SELECT 'battalion' AS dimension, md5(concat_ws('|', battalion, station_area)) AS key,
       COUNT(*) AS tuples, CAST(SUM(n) AS BIGINT) AS rows
FROM b GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'district', md5(concat_ws('|', neighborhood_district, city, zipcode)), COUNT(*), CAST(SUM(n) AS BIGINT)
FROM d GROUP BY 2 HAVING COUNT(*) >= 2
