-- The catalogue of the newest parseable snapshot (first polygonal listing per named collection by
-- layer order urban, event, event-priority, then feature order), ranked by last capture (newest
-- first), then event name, then collection, missing values last.
WITH f AS (
  SELECT file_name, fetched_at, body::JSON AS j FROM catalog_files
  WHERE json_valid(body) AND json_extract_string(body, '$.type') = 'FeatureCollection'
    AND json_type(body::JSON -> '$.features') = 'ARRAY'),
newest AS (SELECT * FROM f ORDER BY fetched_at DESC, file_name DESC LIMIT 1),
e AS (SELECT file_name, unnest(range(json_array_length(j -> '$.features')::BIGINT)) AS i, j FROM newest),
l AS (
  SELECT i, j -> ('$.features[' || i || ']') AS ft FROM e),
c AS (
  SELECT i,
         json_extract_string(ft, '$.properties.collection') AS collection,
         json_extract_string(ft, '$.properties.layer') AS layer,
         json_extract_string(ft, '$.properties."event-name"') AS event_name,
         json_extract_string(ft, '$.properties."last-capture-date"') AS lc,
         json_extract_string(ft, '$.geometry.type') AS gt
  FROM l),
named AS (
  SELECT *, CASE layer WHEN 'urban' THEN 0 WHEN 'event' THEN 1 WHEN 'event-priority' THEN 2 ELSE 3 END AS lr,
         CASE WHEN regexp_matches(lc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
              THEN TRY_CAST(lc AS TIMESTAMPTZ) END AS last_capture_date
  FROM c WHERE collection IS NOT NULL AND trim(collection) != '' AND gt IN ('Polygon', 'MultiPolygon')),
firsts AS (
  SELECT collection, arg_min({'t': last_capture_date, 'n': event_name}, (lr, layer, i)) AS w
  FROM named GROUP BY collection)
SELECT row_number() OVER (ORDER BY w.t DESC NULLS LAST, w.n ASC NULLS LAST, collection ASC)::BIGINT AS rank,
       collection, w.t AS last_capture_date, w.n AS event_name
FROM firsts
