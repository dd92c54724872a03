-- Calendar attributes of every distinct incident day.
WITH d AS (SELECT DISTINCT CAST(CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS DATE) AS day FROM incident_extract)
SELECT CAST(day AS TIMESTAMP) AS date, CAST(year(day) AS INTEGER) AS year,
       CAST(month(day) AS INTEGER) AS month, CAST(quarter(day) AS INTEGER) AS quarter,
       strftime(day, '%a') AS d_o_w, CAST(day(day) AS VARCHAR) AS d_o_m,
       CAST(dayofyear(day) AS VARCHAR) AS d_o_y
FROM d WHERE day IS NOT NULL
