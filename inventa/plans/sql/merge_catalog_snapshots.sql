-- Every parseable snapshot's first polygonal listing per named collection (layer order urban,
-- event, event-priority, then feature order), merged so the listing from the file with the
-- greatest fetch time (then file name) wins; first_seen is the earliest fetch listing it.
WITH f AS (
  SELECT file_name, fetched_at, body::JSON AS j FROM catalog_files
  WHERE json_valid(body) AND json_extract_string(body, '$.type') = 'FeatureCollection'
    AND json_type(body::JSON -> '$.features') = 'ARRAY'),
e AS (SELECT file_name, fetched_at, unnest(range(json_array_length(j -> '$.features')::BIGINT)) AS i, j FROM f),
l AS (SELECT file_name, fetched_at, i, j -> ('$.features[' || i || ']') AS ft FROM e),
c AS (
  SELECT file_name, fetched_at, i,
         json_extract_string(ft, '$.properties.collection') AS collection,
         json_extract_string(ft, '$.properties.layer') AS layer,
         json_extract_string(ft, '$.properties."event-id"') AS event_id,
         json_extract_string(ft, '$.properties."event-name"') AS event_name,
         TRY_CAST(json_extract(ft, '$.properties."avg-gsd"') AS DOUBLE) AS avg_gsd,
         json_extract_string(ft, '$.properties."first-capture-date"') AS fc,
         json_extract_string(ft, '$.properties."last-capture-date"') AS lc,
         json_extract_string(ft, '$.geometry.type') AS gt
  FROM l),
named AS (
  SELECT *, CASE layer WHEN 'urban' THEN 0 WHEN 'event' THEN 1 WHEN 'event-priority' THEN 2 ELSE 3 END AS lr,
         CASE WHEN regexp_matches(fc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
              THEN TRY_CAST(fc AS TIMESTAMPTZ) END AS first_capture_date,
         CASE WHEN regexp_matches(lc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
              THEN TRY_CAST(lc AS TIMESTAMPTZ) END AS last_capture_date
  FROM c WHERE collection IS NOT NULL AND trim(collection) != '' AND gt IN ('Polygon', 'MultiPolygon')),
per_file AS (
  SELECT file_name, fetched_at, collection,
         arg_min({'layer': layer, 'event_id': event_id, 'event_name': event_name, 'avg_gsd': avg_gsd,
                  'fcd': first_capture_date, 'lcd': last_capture_date}, (lr, layer, i)) AS w
  FROM named GROUP BY file_name, fetched_at, collection),
merged AS (
  SELECT collection, arg_max(w, (fetched_at, file_name)) AS w, min(fetched_at) AS first_seen,
         max({'t': fetched_at, 'f': file_name}).t AS last_fetched
  FROM per_file GROUP BY collection)
SELECT collection, w.layer AS layer, w.event_id AS event_id, w.event_name AS event_name, w.avg_gsd AS avg_gsd,
       w.fcd AS first_capture_date, w.lcd AS last_capture_date, first_seen, last_fetched
FROM merged
