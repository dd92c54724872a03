-- Distinct responses per folded battalion: count, mean and maximum seconds from alarm to arrival.
WITH r AS (SELECT DISTINCT id, upper(regexp_replace(battalion, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS battalion,
                  alarm_dttm, arrival_dttm
           FROM incident_extract
           WHERE id IS NOT NULL AND alarm_dttm IS NOT NULL AND arrival_dttm IS NOT NULL
             AND arrival_dttm >= alarm_dttm)
SELECT battalion, COUNT(*) AS responses,
       AVG(date_diff('microsecond', alarm_dttm, arrival_dttm) / 1e6) AS avg_seconds,
       MAX(date_diff('microsecond', alarm_dttm, arrival_dttm) / 1e6) AS max_seconds
FROM r GROUP BY battalion
