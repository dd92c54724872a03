-- Ids delivered in two or more payload versions, with the columns that changed.
WITH v AS (SELECT * EXCLUDE (source_file, extract_day), MIN(extract_day) AS first_day, MAX(extract_day) AS last_day
           FROM incident_extract WHERE id IS NOT NULL
           GROUP BY ALL),
s AS (SELECT id, COALESCE(CAST(COLUMNS(* EXCLUDE (id, first_day, last_day)) AS VARCHAR), chr(0)) FROM v),
c AS (UNPIVOT s ON COLUMNS(* EXCLUDE (id)) INTO NAME col VALUE val),
chg AS (SELECT id, col FROM c GROUP BY id, col HAVING COUNT(DISTINCT val) > 1),
per AS (SELECT id, COUNT(*) AS versions, MIN(first_day) AS first_day, MAX(last_day) AS last_day
        FROM v GROUP BY id HAVING COUNT(*) >= 2)
SELECT per.id, per.versions, per.first_day, per.last_day,
       COALESCE(list_sort(list(chg.col) FILTER (WHERE chg.col IS NOT NULL)), []::VARCHAR[]) AS changed_columns
FROM per LEFT JOIN chg ON per.id = chg.id
GROUP BY ALL
