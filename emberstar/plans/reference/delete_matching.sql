-- Prior district members whose hash key the extract no longer shows.
SELECT * FROM dim_district_prior p
WHERE NOT EXISTS (SELECT 1 FROM incident_extract e
                  WHERE md5(concat_ws('|', e.neighborhood_district, e.city, e.zipcode)) = p.id_district)
