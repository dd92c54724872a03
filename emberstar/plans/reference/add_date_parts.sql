-- Every extract row with integer year, month and day of the incident date.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS _ts FROM incident_extract)
SELECT * EXCLUDE (_ts), CAST(year(_ts) AS INTEGER) AS year, CAST(month(_ts) AS INTEGER) AS month,
       CAST(day(_ts) AS INTEGER) AS day
FROM t
