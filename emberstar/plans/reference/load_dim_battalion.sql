-- The battalion dimension after the load: prior rows plus unseen members keyed after the maximum.
WITH dim_b AS (
  SELECT sk_battalion, id_battalion, battalion, station_area FROM dim_battalion_prior
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(sk_battalion), 0) FROM dim_battalion_prior)
              + row_number() OVER (ORDER BY id_battalion) AS BIGINT), id_battalion, battalion, station_area
  FROM (SELECT DISTINCT md5(concat_ws('|', battalion, station_area)) AS id_battalion,
               battalion, station_area FROM incident_extract)
  WHERE id_battalion NOT IN (SELECT id_battalion FROM dim_battalion_prior))
SELECT * FROM dim_b
