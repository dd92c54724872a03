-- The twenty folded addresses with the most distinct ids; ties by address.
WITH c AS (SELECT upper(regexp_replace(regexp_replace(address, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[\s\p{Z}\x{85}]+', ' ', 'g')) AS address, COUNT(DISTINCT id) AS incidents
           FROM incident_extract WHERE id IS NOT NULL AND address IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, address) AS INTEGER) AS rank, address, incidents
FROM c ORDER BY incidents DESC, address LIMIT 20
