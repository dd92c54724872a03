-- Distinct district members with their hash key.
SELECT md5(concat_ws('|', neighborhood_district, city, zipcode)) AS id_district,
       neighborhood_district, city, zipcode
FROM (SELECT DISTINCT neighborhood_district, city, zipcode FROM incident_extract)
