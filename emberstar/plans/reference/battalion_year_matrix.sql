-- Incidents with an id per battalion and calendar year over the fact built from the extract.
WITH staged AS (SELECT DISTINCT * EXCLUDE (source_file, extract_day, battalion, station_area, neighborhood_district, city, zipcode, incident_date),
         md5(concat_ws('|', battalion, station_area)) AS id_battalion,
         md5(concat_ws('|', neighborhood_district, city, zipcode)) AS id_district,
         CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS incident_date
       FROM incident_extract), dim_d AS (
  SELECT sk_district, id_district, neighborhood_district, city, zipcode FROM dim_district_prior
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(sk_district), 0) FROM dim_district_prior)
              + row_number() OVER (ORDER BY id_district) AS BIGINT), id_district, neighborhood_district, city, zipcode
  FROM (SELECT DISTINCT md5(concat_ws('|', neighborhood_district, city, zipcode)) AS id_district,
               neighborhood_district, city, zipcode FROM incident_extract)
  WHERE id_district NOT IN (SELECT id_district FROM dim_district_prior)), dim_b AS (
  SELECT sk_battalion, id_battalion, battalion, station_area FROM dim_battalion_prior
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(sk_battalion), 0) FROM dim_battalion_prior)
              + row_number() OVER (ORDER BY id_battalion) AS BIGINT), id_battalion, battalion, station_area
  FROM (SELECT DISTINCT md5(concat_ws('|', battalion, station_area)) AS id_battalion,
               battalion, station_area FROM incident_extract)
  WHERE id_battalion NOT IN (SELECT id_battalion FROM dim_battalion_prior)), fact AS (
  SELECT s.*, kd.sk AS sk_district, kb.sk AS sk_battalion,
         CASE WHEN s.incident_date = date_trunc('day', s.incident_date)
                   AND CAST(s.incident_date AS DATE) BETWEEN DATE '2002-01-01' AND DATE '2021-12-31'
              THEN CAST(date_diff('day', DATE '2002-01-01', CAST(s.incident_date AS DATE)) + 1 AS BIGINT) END AS sk_date
  FROM staged s
  LEFT JOIN (SELECT id_district, MIN(sk_district) AS sk FROM dim_d GROUP BY 1) kd ON s.id_district = kd.id_district
  LEFT JOIN (SELECT id_battalion, MIN(sk_battalion) AS sk FROM dim_b GROUP BY 1) kb ON s.id_battalion = kb.id_battalion)
SELECT b.battalion,
       CAST(year(CAST(f.incident_date AS DATE)) AS INTEGER) * CASE WHEN f.sk_date IS NULL THEN NULL ELSE 1 END AS year,
       COUNT(f.id) AS amount_incidents
FROM fact f LEFT JOIN dim_b b ON f.sk_battalion = b.sk_battalion
GROUP BY 1, 2
