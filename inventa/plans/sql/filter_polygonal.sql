-- Polygonal ground features only.
SELECT feature_id, layer, geom_type FROM ground_features
WHERE geom_type IN ('Polygon', 'MultiPolygon') AND geometry IS NOT NULL
