-- Battalion and district surrogate keys of the prior dimensions on every extract row.
WITH e AS (SELECT source_file, id, md5(concat_ws('|', battalion, station_area)) AS id_battalion,
                  md5(concat_ws('|', neighborhood_district, city, zipcode)) AS id_district
           FROM incident_extract)
SELECT e.source_file, e.id, e.id_battalion, e.id_district, b.sk_battalion, d.sk_district
FROM e LEFT JOIN dim_battalion_prior b ON e.id_battalion = b.id_battalion
       LEFT JOIN dim_district_prior d ON e.id_district = d.id_district
