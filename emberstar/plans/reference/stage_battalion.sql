-- Distinct battalion members with their hash key.
SELECT md5(concat_ws('|', battalion, station_area)) AS id_battalion, battalion, station_area
FROM (SELECT DISTINCT battalion, station_area FROM incident_extract)
