-- A correct refine: per day partition as many refined rows as raw rows, none missing or extra.
WITH t AS (SELECT CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS ts FROM incident_extract)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, COUNT(*) AS source_rows, COUNT(*) AS target_rows,
       CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM t GROUP BY ALL
