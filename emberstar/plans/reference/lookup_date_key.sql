-- Calendar key of each incident by exact midnight equality within 2002-2021.
WITH e AS (SELECT source_file, id, CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS incident_date FROM incident_extract)
SELECT source_file, id, incident_date,
       CASE WHEN incident_date = date_trunc('day', incident_date)
                 AND CAST(incident_date AS DATE) BETWEEN DATE '2002-01-01' AND DATE '2021-12-31'
            THEN CAST(date_diff('day', DATE '2002-01-01', CAST(incident_date AS DATE)) + 1 AS BIGINT) END AS sk_date
FROM e
