-- Rows per extract day and lag in days from the incident date to the file day.
WITH t AS (SELECT extract_day, CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS ts FROM incident_extract)
SELECT extract_day, CAST(date_diff('day', CAST(ts AS DATE), extract_day) AS INTEGER) AS lag_days,
       COUNT(*) AS rows
FROM t WHERE ts IS NOT NULL
GROUP BY ALL
