-- Footprint bounds after converting every vertex from Web Mercator to degrees.
WITH v AS (
  SELECT structure_id, parcel_id, region, rid,
         unnest(flatten(flatten(geometry))) AS p
  FROM (SELECT *, row_number() OVER () AS rid FROM structures))
SELECT structure_id, parcel_id, region,
       min(p.x * 180 / (pi() * 6378137.0)) AS xmin,
       min((2 * atan(exp(p.y / 6378137.0)) - pi() / 2) * 180 / pi()) AS ymin,
       max(p.x * 180 / (pi() * 6378137.0)) AS xmax,
       max((2 * atan(exp(p.y / 6378137.0)) - pi() / 2) * 180 / pi()) AS ymax
FROM v GROUP BY structure_id, parcel_id, region, rid
