-- Spread of refined rows over day partitions, per incident year.
WITH t AS (SELECT CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS ts FROM incident_extract),
p AS (SELECT CAST(year(ts) AS INTEGER) AS year, month(ts) AS month, day(ts) AS day, COUNT(*) AS n
      FROM t GROUP BY ALL)
SELECT year, COUNT(*) AS partitions, CAST(SUM(n) AS BIGINT) AS rows, CAST(MAX(n) AS BIGINT) AS max_partition_rows,
       MAX(n) / (SUM(n) / COUNT(*)) AS skew
FROM p GROUP BY year
