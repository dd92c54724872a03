-- Every extract row with hash keys over the JSON array of the attribute values.
SELECT *, md5(CAST(to_json([battalion, station_area]) AS VARCHAR)) AS id_battalion,
       md5(CAST(to_json([neighborhood_district, city, zipcode]) AS VARCHAR)) AS id_district
FROM incident_extract
