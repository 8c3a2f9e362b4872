-- Parcel count and mean area per imagery collection (null is its own group).
SELECT imagery_collection_name AS collection, count(*) AS n, avg(parcel_area) AS mean_area
FROM parcels GROUP BY imagery_collection_name
