-- District members numbered by ascending hash key.
WITH m AS (SELECT DISTINCT md5(concat_ws('|', neighborhood_district, city, zipcode)) AS id_district,
                  neighborhood_district, city, zipcode FROM incident_extract)
SELECT CAST(row_number() OVER (ORDER BY id_district) AS BIGINT) AS sk_district, * FROM m
