-- Losses per property use and incident year over each incident's latest version.
WITH rows AS (SELECT extract_day, id, md5(concat_ws('|', neighborhood_district, city, zipcode)) AS id_district,
         md5(concat_ws('|', battalion, station_area)) AS id_battalion,
         * EXCLUDE (source_file, extract_day, id, battalion, station_area, neighborhood_district, city, zipcode, incident_date),
         CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS incident_date
       FROM incident_extract),
staged_rows AS (SELECT extract_day, id, id_district, id_battalion, incident_number, exposure_number, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, estimated_property_loss, estimated_contents_loss, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, property_use, detectors_present, supervisor_district, point, CAST(year(incident_date) AS INTEGER) AS year,
         CAST(month(incident_date) AS INTEGER) AS month, CAST(day(incident_date) AS INTEGER) AS day FROM rows),
latest AS (SELECT id, MAX(extract_day) AS d FROM staged_rows GROUP BY id),
cur AS (SELECT DISTINCT s.* EXCLUDE (extract_day)
        FROM staged_rows s JOIN latest l ON s.id IS NOT DISTINCT FROM l.id AND s.extract_day = l.d)
SELECT property_use, year, COUNT(DISTINCT id) AS incidents,
       CAST(SUM(estimated_property_loss) AS BIGINT) AS property_loss,
       SUM(estimated_contents_loss) AS contents_loss,
       COUNT(*) FILTER (WHERE estimated_property_loss IS NOT NULL OR estimated_contents_loss IS NOT NULL) AS rows_with_loss
FROM cur GROUP BY ALL
