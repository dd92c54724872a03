-- The sender's manifest against the rows that landed per file.
WITH l AS (SELECT source_file, COUNT(*) AS landed_rows, MIN(extract_day) AS landed_day
           FROM incident_extract GROUP BY 1)
SELECT COALESCE(m.source_file, l.source_file) AS source_file,
       COALESCE(m.extract_day, l.landed_day) AS extract_day,
       CAST(m.declared_rows AS BIGINT) AS declared_rows,
       CAST(COALESCE(l.landed_rows, 0) AS BIGINT) AS landed_rows,
       CASE WHEN m.source_file IS NOT NULL THEN CAST(m.delivered_at AS DATE) > m.extract_day END AS late,
       CASE WHEN m.source_file IS NULL THEN 'unlisted'
            WHEN m.declared_rows IS NULL THEN 'undeclared'
            WHEN COALESCE(l.landed_rows, 0) = 0 AND m.declared_rows > 0 THEN 'missing'
            WHEN COALESCE(l.landed_rows, 0) <> m.declared_rows THEN 'mismatch'
            ELSE 'ok' END AS status
FROM extract_manifest m FULL OUTER JOIN l ON m.source_file = l.source_file
