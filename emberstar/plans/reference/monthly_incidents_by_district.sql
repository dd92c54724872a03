-- Distinct ids per incident year, month and folded neighborhood district.
WITH t AS (SELECT id, CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS ts, upper(regexp_replace(regexp_replace(neighborhood_district, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[\s\p{Z}\x{85}]+', ' ', 'g')) AS district
           FROM incident_extract WHERE id IS NOT NULL)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, district,
       COUNT(DISTINCT id) AS incidents
FROM t WHERE ts IS NOT NULL
GROUP BY ALL
