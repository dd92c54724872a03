-- Per id in both sources and attribute: the differing sets of delivered values.
WITH feed AS (
  WITH p AS (SELECT page_id, fetched_at, body FROM feed_pages
             WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
  r AS (SELECT page_id, fetched_at, n AS record_no, json_extract(body, CAST(n AS BIGINT)) AS rec
        FROM p, LATERAL (SELECT unnest(generate_series(0, CAST(json_array_length(body) AS BIGINT) - 1)) AS n))
  SELECT page_id, CAST(record_no AS INTEGER) AS record_no, fetched_at,
         TRY_CAST(trim(rec->>'id') AS BIGINT) AS id,
         TRY_CAST(trim(rec->>'incident_number') AS BIGINT) AS incident_number,
         TRY_CAST(trim(rec->>'incident_date') AS TIMESTAMP) AS incident_date,
         TRY_CAST(trim(rec->>'alarm_dttm') AS TIMESTAMP) AS alarm_dttm,
         rec->>'battalion' AS battalion, rec->>'station_area' AS station_area,
         rec->>'neighborhood_district' AS neighborhood_district, rec->>'city' AS city,
         rec->>'zipcode' AS zipcode, rec->>'primary_situation' AS primary_situation,
         TRY_CAST(trim(rec->>'suppression_units') AS INTEGER) AS suppression_units,
         TRY_CAST(trim(rec->>'estimated_property_loss') AS INTEGER) AS estimated_property_loss,
         TRY_CAST(json_extract(rec, '$.point.coordinates[0]') AS DOUBLE) AS lon,
         TRY_CAST(json_extract(rec, '$.point.coordinates[1]') AS DOUBLE) AS lat,
         TRY_CAST(trim(rec->>'data_as_of') AS TIMESTAMP) AS data_as_of
  FROM r
),
ids AS (SELECT id FROM incident_extract WHERE id IS NOT NULL INTERSECT SELECT id FROM feed WHERE id IS NOT NULL),
attrs AS (SELECT unnest(['battalion', 'station_area', 'neighborhood_district', 'city', 'zipcode']) AS attribute),
e AS (UNPIVOT (SELECT id, battalion, station_area, neighborhood_district, city, zipcode
               FROM incident_extract WHERE id IS NOT NULL)
      ON battalion, station_area, neighborhood_district, city, zipcode INTO NAME attribute VALUE value),
f AS (UNPIVOT (SELECT id, battalion, station_area, neighborhood_district, city, zipcode
               FROM feed WHERE id IS NOT NULL)
      ON battalion, station_area, neighborhood_district, city, zipcode INTO NAME attribute VALUE value),
es AS (SELECT id, attribute, list_sort(list(DISTINCT value)) AS v FROM e WHERE value IS NOT NULL GROUP BY ALL),
fs AS (SELECT id, attribute, list_sort(list(DISTINCT value)) AS v FROM f WHERE value IS NOT NULL GROUP BY ALL),
j AS (SELECT ids.id, attrs.attribute, COALESCE(es.v, []::VARCHAR[]) AS extract_values,
             COALESCE(fs.v, []::VARCHAR[]) AS feed_values
      FROM ids CROSS JOIN attrs
      LEFT JOIN es ON es.id = ids.id AND es.attribute = attrs.attribute
      LEFT JOIN fs ON fs.id = ids.id AND fs.attribute = attrs.attribute)
SELECT * FROM j WHERE extract_values <> feed_values
