-- Building rows whose stored bounds meet the default box, converted to Web Mercator metres.
WITH b AS (SELECT 6378137.0 * radians(150.5) AS x0, 6378137.0 * ln(tan(pi() / 4 + radians(-34.5) / 2)) AS y0,
                  6378137.0 * radians(151.5) AS x1, 6378137.0 * ln(tan(pi() / 4 + radians(-33.5) / 2)) AS y1)
SELECT structure_id, parcel_id, region FROM structures, b
WHERE xmax >= b.x0 AND xmin <= b.x1 AND ymax >= b.y0 AND ymin <= b.y1
