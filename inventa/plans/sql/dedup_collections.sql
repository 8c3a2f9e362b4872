-- Per snapshot and non-blank collection: the listing that comes first by layer order (urban,
-- event, event-priority, then other layers by name), then feature order; and its listing count.
WITH f AS (
  SELECT file_name, body::JSON AS j FROM catalog_files
  WHERE json_valid(body) AND json_extract_string(body, '$.type') = 'FeatureCollection'
    AND json_type(body::JSON -> '$.features') = 'ARRAY'),
e AS (SELECT file_name, unnest(range(json_array_length(j -> '$.features')::BIGINT)) AS i, j FROM f),
l AS (
  SELECT file_name, i,
         json_extract_string(j -> ('$.features[' || i || ']'), '$.properties.collection') AS collection,
         json_extract_string(j -> ('$.features[' || i || ']'), '$.properties.layer') AS layer
  FROM e),
named AS (
  SELECT *, CASE layer WHEN 'urban' THEN 0 WHEN 'event' THEN 1 WHEN 'event-priority' THEN 2 ELSE 3 END AS lr
  FROM l WHERE collection IS NOT NULL AND trim(collection) != '')
SELECT file_name, collection,
       arg_min(layer, (lr, CASE WHEN lr = 3 THEN layer END, i)) AS kept_layer,
       arg_min(i, (lr, CASE WHEN lr = 3 THEN layer END, i))::BIGINT AS feature_index,
       count(*) AS n_listings
FROM named GROUP BY file_name, collection
