-- The extract without the five dimension attributes.
SELECT * EXCLUDE (battalion, station_area, neighborhood_district, city, zipcode) FROM incident_extract
