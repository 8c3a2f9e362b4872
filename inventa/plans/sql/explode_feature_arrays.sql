-- One row per element of each layer's feature array of rows whose features text is a JSON object.
WITH d AS (SELECT DISTINCT * FROM parcel_batches),
ok AS (SELECT *, try_cast(features AS JSON) AS j FROM d),
obj AS (SELECT * FROM ok WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
k AS (SELECT batch_file, row_no, parcel_id, j, unnest(json_keys(j)) AS layer FROM obj),
e AS (SELECT batch_file, row_no, parcel_id, layer,
             unnest(range(json_array_length(j -> ('$."' || layer || '"'))::BIGINT)) AS position, j FROM k)
SELECT batch_file, row_no, layer, position::BIGINT AS position, parcel_id,
       json_extract_string(j, '$."' || layer || '"[' || position || '].type') AS feature_type,
       TRY_CAST(json_extract(j, '$."' || layer || '"[' || position || '].area') AS DOUBLE) AS feature_area,
       json_extract_string(j, '$."' || layer || '"[' || position || '].geometry') AS geometry_wkt
FROM e
