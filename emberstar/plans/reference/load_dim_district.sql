-- The district dimension after the load: prior rows plus unseen members keyed after the maximum.
WITH dim_d AS (
  SELECT sk_district, id_district, neighborhood_district, city, zipcode FROM dim_district_prior
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(sk_district), 0) FROM dim_district_prior)
              + row_number() OVER (ORDER BY id_district) AS BIGINT), id_district, neighborhood_district, city, zipcode
  FROM (SELECT DISTINCT md5(concat_ws('|', neighborhood_district, city, zipcode)) AS id_district,
               neighborhood_district, city, zipcode FROM incident_extract)
  WHERE id_district NOT IN (SELECT id_district FROM dim_district_prior))
SELECT * FROM dim_d
