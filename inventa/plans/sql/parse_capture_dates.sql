-- Parsed capture dates per listed feature (ISO-8601 instants with Z or an offset, else null),
-- the snapshot's fetch time, and how many non-null date texts failed to parse.
WITH f AS (
  SELECT file_name, fetched_at, body::JSON AS j FROM catalog_files
  WHERE json_valid(body) AND json_extract_string(body, '$.type') = 'FeatureCollection'
    AND json_type(body::JSON -> '$.features') = 'ARRAY'),
e AS (SELECT file_name, fetched_at, unnest(range(json_array_length(j -> '$.features')::BIGINT)) AS i, j FROM f),
p AS (
  SELECT file_name, fetched_at, i,
         json_extract_string(j -> ('$.features[' || i || ']'), '$.properties."first-capture-date"') AS fc,
         json_extract_string(j -> ('$.features[' || i || ']'), '$.properties."last-capture-date"') AS lc
  FROM e),
d AS (
  SELECT *,
         CASE WHEN regexp_matches(fc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
              THEN TRY_CAST(fc AS TIMESTAMPTZ) END AS first,
         CASE WHEN regexp_matches(lc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
              THEN TRY_CAST(lc AS TIMESTAMPTZ) END AS last
  FROM p)
SELECT file_name, i::BIGINT AS feature_index, first, last, fetched_at AS fetch_date,
       ((CASE WHEN fc IS NOT NULL AND first IS NULL THEN 1 ELSE 0 END)
        + (CASE WHEN lc IS NOT NULL AND last IS NULL THEN 1 ELSE 0 END))::BIGINT AS bad_dates
FROM d
