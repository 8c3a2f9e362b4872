-- The ten imagery collections matched to the most parcel rows.
SELECT row_number() OVER (ORDER BY n DESC, collection)::BIGINT AS rank, collection, n FROM (
  SELECT imagery_collection_name AS collection, count(*) AS n FROM parcels
  WHERE imagery_collection_name IS NOT NULL GROUP BY 1 ORDER BY n DESC, collection LIMIT 10)
