-- The last file day's staged batch upserted by id into the staged rows of earlier days.
WITH rows AS (SELECT extract_day, id, md5(concat_ws('|', neighborhood_district, city, zipcode)) AS id_district,
         md5(concat_ws('|', battalion, station_area)) AS id_battalion,
         * EXCLUDE (source_file, extract_day, id, battalion, station_area, neighborhood_district, city, zipcode, incident_date),
         CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS incident_date
       FROM incident_extract),
staged_rows AS (SELECT extract_day, id, id_district, id_battalion, incident_number, exposure_number, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, estimated_property_loss, estimated_contents_loss, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, property_use, detectors_present, supervisor_district, point, CAST(year(incident_date) AS INTEGER) AS year,
         CAST(month(incident_date) AS INTEGER) AS month, CAST(day(incident_date) AS INTEGER) AS day FROM rows),
last AS (SELECT MAX(extract_day) AS d FROM staged_rows),
target AS (SELECT DISTINCT * EXCLUDE (extract_day) FROM staged_rows WHERE extract_day < (SELECT d FROM last)),
batch AS (SELECT DISTINCT * EXCLUDE (extract_day) FROM staged_rows WHERE extract_day = (SELECT d FROM last))
SELECT * FROM target WHERE id IS NULL OR id NOT IN (SELECT id FROM batch WHERE id IS NOT NULL)
UNION ALL
SELECT * FROM batch
