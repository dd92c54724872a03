-- Distinct battalion and station pairs as delivered.
SELECT DISTINCT battalion, station_area FROM incident_extract
