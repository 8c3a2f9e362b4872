-- Parcels whose closed area lies within 0.01 degrees of the default point (the stated centroid of
-- the parcel with the least id); distance 0 inside, holes outside.
WITH pt AS (SELECT arg_min(longitude, parcel_id) AS px, arg_min(latitude, parcel_id) AS py
            FROM parcels WHERE geometry IS NOT NULL),
p AS (SELECT row_number() OVER () AS rid, parcel_id, region, geometry FROM parcels WHERE geometry IS NOT NULL),
parts AS (SELECT rid, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pn FROM p),
rings AS (SELECT rid, pn, unnest(part) AS r, generate_subscripts(part, 1) AS rn FROM parts),
edges AS (SELECT rid, pn, rn, r, unnest(range(1, len(r))) AS i FROM rings),
e AS (SELECT rid, pn, rn, r[i].x AS x1, r[i].y AS y1, r[i + 1].x AS x2, r[i + 1].y AS y2, px, py FROM edges, pt),
t AS (SELECT *, CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) = 0 THEN 0.0
                     ELSE greatest(0.0, least(1.0, ((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1))
                                                   / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) END AS u
      FROM e),
seg AS (SELECT rid, pn, rn,
               sqrt((px - (x1 + u * (x2 - x1))) * (px - (x1 + u * (x2 - x1)))
                    + (py - (y1 + u * (y2 - y1))) * (py - (y1 + u * (y2 - y1)))) AS dist,
               CASE WHEN (y1 > py) != (y2 > py) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END AS xing
        FROM t),
ring_in AS (SELECT rid, pn, rn, sum(xing) % 2 = 1 AS inside, min(dist) AS md FROM seg GROUP BY rid, pn, rn),
part_in AS (SELECT rid, pn, bool_or(rn = 1 AND inside) AND NOT bool_or(rn > 1 AND inside) AS inside, min(md) AS md
            FROM ring_in GROUP BY rid, pn),
poly AS (SELECT rid, bool_or(inside) AS inside, min(md) AS md FROM part_in GROUP BY rid)
SELECT p.parcel_id, p.region, CASE WHEN poly.inside THEN 0.0 ELSE poly.md END AS distance
FROM p JOIN poly USING (rid)
WHERE CASE WHEN poly.inside THEN 0.0 ELSE poly.md END <= 0.01
