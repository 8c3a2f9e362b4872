-- Area (square degrees, holes subtracted), area-weighted centroid and shell vertex count of each
-- building row after converting its vertices from Web Mercator to degrees.
WITH s AS (SELECT row_number() OVER () AS rid, structure_id, parcel_id, region, geom_type, geometry FROM structures),
parts AS (SELECT rid, unnest(geometry) AS part FROM s),
rings AS (SELECT rid, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts),
deg AS (
  SELECT rid, ri,
         list_transform(ring, lambda v: {'x': v.x * 180 / (pi() * 6378137.0),
                                    'y': (2 * atan(exp(v.y / 6378137.0)) - pi() / 2) * 180 / pi()}) AS r
  FROM rings),
terms AS (
  SELECT rid, CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END AS w, r[1].x AS ox, r[1].y AS oy,
         list_transform(range(1, len(r)), lambda i: {
           'c': (r[i].x - r[1].x) * (r[i + 1].y - r[1].y) - (r[i + 1].x - r[1].x) * (r[i].y - r[1].y),
           'sx': (r[i].x - r[1].x) + (r[i + 1].x - r[1].x),
           'sy': (r[i].y - r[1].y) + (r[i + 1].y - r[1].y)}) AS t
  FROM deg WHERE len(r) >= 3),
sums AS (
  SELECT rid, w, ox, oy, list_sum(list_transform(t, lambda e: e.c)) AS a2,
         list_sum(list_transform(t, lambda e: e.sx * e.c)) AS mx, list_sum(list_transform(t, lambda e: e.sy * e.c)) AS my
  FROM terms),
agg AS (
  SELECT rid, sum(w * abs(a2) / 2) AS area,
         sum(w * abs(a2) / 2 * ox + w * sign(a2) * mx / 6) AS wx,
         sum(w * abs(a2) / 2 * oy + w * sign(a2) * my / 6) AS wy
  FROM sums GROUP BY rid)
SELECT s.structure_id, s.parcel_id, s.region, coalesce(agg.area, 0.0) AS area,
       CASE WHEN agg.area != 0 THEN agg.wx / agg.area END AS cx,
       CASE WHEN agg.area != 0 THEN agg.wy / agg.area END AS cy,
       (CASE WHEN s.geom_type = 'Polygon' THEN coalesce(len(s.geometry[1][1]), 0) ELSE 0 END)::BIGINT AS n_vertices
FROM s LEFT JOIN agg USING (rid)
