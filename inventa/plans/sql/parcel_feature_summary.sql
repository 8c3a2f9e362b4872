-- Per distinct parcel id and each of the seven ground layers: any, count, total area.
WITH ids AS (SELECT DISTINCT parcel_id FROM parcels),
layers AS (SELECT unnest(['pools', 'trampolines', 'sports_pitches', 'solar_panels_ground', 'wooden_decks',
                          'driveways', 'vehicles']) AS layer),
agg AS (SELECT parcel_id, layer, count(*) AS n, sum(feature_area) AS area FROM ground_features GROUP BY 1, 2)
SELECT ids.parcel_id, layers.layer, coalesce(agg.n, 0) > 0 AS has, coalesce(agg.n, 0)::BIGINT AS n,
       coalesce(agg.area, 0.0) AS area
FROM ids CROSS JOIN layers LEFT JOIN agg ON agg.parcel_id = ids.parcel_id AND agg.layer = layers.layer
