-- Prior dimension members stored under more than one surrogate key.
SELECT 'battalion' AS dimension, id_battalion AS id, COUNT(*) AS sk_count,
       CAST(MIN(sk_battalion) AS BIGINT) AS min_sk, CAST(MAX(sk_battalion) AS BIGINT) AS max_sk
FROM dim_battalion_prior GROUP BY id_battalion HAVING COUNT(*) >= 2
UNION ALL
SELECT 'district', id_district, COUNT(*), CAST(MIN(sk_district) AS BIGINT), CAST(MAX(sk_district) AS BIGINT)
FROM dim_district_prior GROUP BY id_district HAVING COUNT(*) >= 2
