-- Per landed file: rows, rows without id, unusable and missing dates, exact repeats.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS TIMESTAMP) END AS ts,
                  incident_date IS NULL OR regexp_replace(incident_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') = '' AS null_date
           FROM incident_extract),
d AS (SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT * FROM incident_extract) GROUP BY 1)
SELECT t.source_file, MIN(extract_day) AS extract_day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE id IS NULL) AS missing_id,
       COUNT(*) FILTER (WHERE NOT null_date AND ts IS NULL) AS bad_date,
       COUNT(*) FILTER (WHERE null_date) AS null_date,
       COUNT(*) - ANY_VALUE(d.n) AS duplicate_rows
FROM t JOIN d ON t.source_file = d.source_file
GROUP BY t.source_file
