-- Distinct incident ids per calendar day 2002-01-01 .. 2021-12-31, zeros included.
WITH d AS (SELECT CAST(range AS DATE) AS day
           FROM range(TIMESTAMP '2002-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY)),
t AS (SELECT DISTINCT CAST(CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS DATE) AS day, id FROM incident_extract WHERE id IS NOT NULL)
SELECT d.day, CAST(COUNT(t.id) AS BIGINT) AS incidents
FROM d LEFT JOIN t ON d.day = t.day
GROUP BY d.day
