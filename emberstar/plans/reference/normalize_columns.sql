-- The extract with normalized names (its names are already lower case without spaces).
SELECT * FROM incident_extract
