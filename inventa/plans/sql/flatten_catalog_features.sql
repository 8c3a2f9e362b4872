-- One row per feature of every snapshot whose body is a JSON FeatureCollection, properties typed;
-- capture dates are ISO-8601 instants with Z or an offset, anything else null.
WITH f AS (
  SELECT file_name, body::JSON AS j FROM catalog_files
  WHERE json_valid(body) AND json_extract_string(body, '$.type') = 'FeatureCollection'
    AND json_type(body::JSON -> '$.features') = 'ARRAY'),
e AS (SELECT file_name, unnest(range(json_array_length(j -> '$.features')::BIGINT)) AS i, j FROM f),
x AS (SELECT file_name, i, j -> ('$.features[' || i || ']') AS ft FROM e),
p AS (
  SELECT file_name, i, ft,
         json_extract_string(ft, '$.properties."first-capture-date"') AS fc,
         json_extract_string(ft, '$.properties."last-capture-date"') AS lc
  FROM x)
SELECT file_name, i::BIGINT AS feature_index,
       json_extract_string(ft, '$.properties.collection') AS collection,
       json_extract_string(ft, '$.properties.layer') AS layer,
       json_extract_string(ft, '$.properties."pretty-name"') AS pretty_name,
       TRY_CAST(json_extract(ft, '$.properties."avg-gsd"') AS DOUBLE) AS avg_gsd,
       CASE WHEN regexp_matches(fc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
            THEN TRY_CAST(fc AS TIMESTAMPTZ) END AS first_capture_date,
       CASE WHEN regexp_matches(lc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
            THEN TRY_CAST(lc AS TIMESTAMPTZ) END AS last_capture_date,
       json_extract_string(ft, '$.properties."event-id"') AS event_id,
       json_extract_string(ft, '$.properties."event-name"') AS event_name,
       json_extract_string(ft, '$.geometry.type') AS geom_type
FROM p
