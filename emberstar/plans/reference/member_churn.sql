-- Per dimension: distinct hash keys only in the extract (new), in both (kept), only stored (gone).
WITH eb AS (SELECT DISTINCT md5(concat_ws('|', battalion, station_area)) AS k FROM incident_extract),
sb AS (SELECT DISTINCT id_battalion AS k FROM dim_battalion_prior),
ed AS (SELECT DISTINCT md5(concat_ws('|', neighborhood_district, city, zipcode)) AS k FROM incident_extract),
sd AS (SELECT DISTINCT id_district AS k FROM dim_district_prior),
b AS (SELECT CASE WHEN sb.k IS NULL THEN 'new' WHEN eb.k IS NULL THEN 'gone' ELSE 'kept' END AS status
      FROM eb FULL OUTER JOIN sb ON eb.k = sb.k),
d AS (SELECT CASE WHEN sd.k IS NULL THEN 'new' WHEN ed.k IS NULL THEN 'gone' ELSE 'kept' END AS status
      FROM ed FULL OUTER JOIN sd ON ed.k = sd.k)
SELECT 'battalion' AS dimension, status, COUNT(*) AS members FROM b GROUP BY status
UNION ALL
SELECT 'district', status, COUNT(*) FROM d GROUP BY status
