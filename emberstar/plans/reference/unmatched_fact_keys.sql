-- Extract rows whose battalion, district or date would get no surrogate key.
WITH e AS (SELECT md5(concat_ws('|', battalion, station_area)) AS kb,
                  md5(concat_ws('|', neighborhood_district, city, zipcode)) AS kd,
                  CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS ts FROM incident_extract)
SELECT 'battalion' AS dimension, COUNT(*) AS unmatched_rows, COUNT(DISTINCT kb) AS unmatched_values
FROM e WHERE kb NOT IN (SELECT id_battalion FROM dim_battalion_prior)
UNION ALL
SELECT 'district', COUNT(*), COUNT(DISTINCT kd)
FROM e WHERE kd NOT IN (SELECT id_district FROM dim_district_prior)
UNION ALL
SELECT 'date', COUNT(*), COUNT(DISTINCT ts) + MAX(CASE WHEN ts IS NULL THEN 1 ELSE 0 END)
FROM e WHERE ts IS NULL OR ts <> date_trunc('day', ts)
         OR CAST(ts AS DATE) NOT BETWEEN DATE '2002-01-01' AND DATE '2021-12-31'
