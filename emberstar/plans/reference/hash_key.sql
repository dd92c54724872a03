-- Every extract row with its battalion and district hash keys.
SELECT *, md5(concat_ws('|', battalion, station_area)) AS id_battalion,
       md5(concat_ws('|', neighborhood_district, city, zipcode)) AS id_district
FROM incident_extract
