-- Staged rows left-joined to both dimensions and the calendar by plain equality.
WITH rows AS (SELECT extract_day, id, md5(concat_ws('|', neighborhood_district, city, zipcode)) AS id_district,
         md5(concat_ws('|', battalion, station_area)) AS id_battalion,
         * EXCLUDE (source_file, extract_day, id, battalion, station_area, neighborhood_district, city, zipcode, incident_date),
         CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS incident_date
       FROM incident_extract),
staged_rows AS (SELECT extract_day, id, id_district, id_battalion, incident_number, exposure_number, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, estimated_property_loss, estimated_contents_loss, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, property_use, detectors_present, supervisor_district, point, CAST(year(incident_date) AS INTEGER) AS year,
         CAST(month(incident_date) AS INTEGER) AS month, CAST(day(incident_date) AS INTEGER) AS day FROM rows), dim_d AS (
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
  WHERE id_battalion NOT IN (SELECT id_battalion FROM dim_battalion_prior)),
staged AS (SELECT DISTINCT * EXCLUDE (extract_day) FROM staged_rows)
SELECT s.*, b.sk_battalion, d.sk_district, CASE WHEN s.incident_date = date_trunc('day', s.incident_date)
                   AND CAST(s.incident_date AS DATE) BETWEEN DATE '2002-01-01' AND DATE '2021-12-31'
              THEN CAST(date_diff('day', DATE '2002-01-01', CAST(s.incident_date AS DATE)) + 1 AS BIGINT) END AS sk_date
FROM staged s
LEFT JOIN dim_b b ON s.id_battalion = b.id_battalion
LEFT JOIN dim_d d ON s.id_district = d.id_district
