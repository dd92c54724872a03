-- Distinct ids per folded city and incident year, against the year before.
WITH t AS (SELECT id, CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS ts, upper(regexp_replace(regexp_replace(city, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[\s\p{Z}\x{85}]+', ' ', 'g')) AS city FROM incident_extract WHERE id IS NOT NULL),
c AS (SELECT city, CAST(year(ts) AS INTEGER) AS year, COUNT(DISTINCT id) AS incidents
      FROM t WHERE ts IS NOT NULL GROUP BY ALL)
SELECT c.city, c.year, c.incidents, p.incidents AS prev_incidents, c.incidents - p.incidents AS change
FROM c LEFT JOIN c AS p ON c.city IS NOT DISTINCT FROM p.city AND p.year = c.year - 1
