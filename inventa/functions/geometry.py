"""Geometry column expressions that stay inside the JVM.

Shapes are ``array<array<array<struct<x:double,y:double>>>>``: parts, rings
(ring 0 is the shell), closed vertex lists. Everything here is built from
``pyspark.sql.functions`` higher-order functions, so it runs without Python
workers: projections between degrees, Web Mercator and UTM, bounds, areas,
centroids, vertex counts and WKT text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from inventa.functions import geosql as GS

# WGS84 / Web Mercator sphere radius in metres.
EARTH_RADIUS = 6378137.0
# WGS84 flattening.
WGS84_F = 1.0 / 298.257223563
# UTM scale factor on the central meridian, false easting and southern false northing.
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_vertices(geom, fn) -> Column:
    """Apply ``fn(vertex) -> struct(x, y)`` to every vertex, keeping order."""
    return F.transform(_col(geom), lambda part: F.transform(part, lambda ring: F.transform(ring, fn)))


def _xy(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def mercator_x_to_lon(x) -> Column:
    return _col(x) * F.lit(180.0 / (math.pi * EARTH_RADIUS))


def mercator_y_to_lat(y) -> Column:
    return (F.lit(2.0) * F.atan(F.exp(_col(y) / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2.0)) * F.lit(180.0 / math.pi)


def lon_to_mercator_x(lon) -> Column:
    return F.lit(EARTH_RADIUS * math.pi / 180.0) * _col(lon)


def lat_to_mercator_y(lat) -> Column:
    return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(math.pi / 4.0) + _col(lat) * F.lit(math.pi / 360.0)))


def mercator_to_lonlat(geom) -> Column:
    """EPSG:3857 metres to EPSG:4326 degrees, vertex by vertex."""
    if isinstance(geom, str):
        return F.expr(GS.mercator_to_lonlat(GS.ident(geom)))
    return map_vertices(geom, lambda v: _xy(mercator_x_to_lon(v.x), mercator_y_to_lat(v.y)))


def lonlat_to_mercator(geom) -> Column:
    """EPSG:4326 degrees to EPSG:3857 metres, vertex by vertex."""
    if isinstance(geom, str):
        return F.expr(GS.lonlat_to_mercator(GS.ident(geom)))
    return map_vertices(geom, lambda v: _xy(lon_to_mercator_x(v.x), lat_to_mercator_y(v.y)))


def mercator_point_to_lonlat(x, y) -> tuple[float, float]:
    """Plain-Python inverse Web Mercator for parameters."""
    return (x * 180.0 / (math.pi * EARTH_RADIUS),
            (2.0 * math.atan(math.exp(y / EARTH_RADIUS)) - math.pi / 2.0) * 180.0 / math.pi)


def lonlat_point_to_mercator(lon, lat) -> tuple[float, float]:
    """Plain-Python forward Web Mercator for parameters."""
    return (EARTH_RADIUS * math.radians(lon),
            EARTH_RADIUS * math.log(math.tan(math.pi / 4.0 + math.radians(lat) / 2.0)))


def all_vertices(geom) -> Column:
    return F.flatten(F.flatten(_col(geom)))


def bounds(geom) -> dict[str, Column]:
    """Box of all vertices as four columns."""
    if isinstance(geom, str):
        return {k: F.expr(v) for k, v in GS.bounds(GS.ident(geom)).items()}
    vs = all_vertices(geom)
    return {
        "xmin": F.array_min(F.transform(vs, lambda v: v.x)),
        "ymin": F.array_min(F.transform(vs, lambda v: v.y)),
        "xmax": F.array_max(F.transform(vs, lambda v: v.x)),
        "ymax": F.array_max(F.transform(vs, lambda v: v.y)),
    }


def with_bounds(df, geom="geometry"):
    b = bounds(geom)
    return df.withColumns(b)


def _ring_sums(ring: Column) -> Column:
    """struct(a2, sx, sy): twice the signed area and the centroid moments of a
    ring, taken about its first vertex for precision."""
    n = F.size(ring)
    o = ring[0]
    terms = F.zip_with(
        F.slice(ring, 1, n - 1),
        F.slice(ring, 2, n - 1),
        lambda p, q: F.struct(
            ((p.x - o.x) * (q.y - o.y) - (q.x - o.x) * (p.y - o.y)).alias("c"),
            (p.x - o.x + q.x - o.x).alias("sx"),
            (p.y - o.y + q.y - o.y).alias("sy"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    summed = F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc.a2 + t.c).alias("a2"),
            (acc.mx + t.sx * t.c).alias("mx"),
            (acc.my + t.sy * t.c).alias("my"),
        ),
    )
    return F.when(n >= 3, summed).otherwise(zero)


def ring_signed_area(ring) -> Column:
    return _ring_sums(_col(ring)).a2 / F.lit(2.0)


def let(expr: Column, fn) -> Column:
    """Evaluate ``expr`` once and pass it to ``fn`` as a lambda variable, so
    that ``fn`` may refer to it several times without copying the expression
    (higher-order functions get no common-subexpression elimination)."""
    return F.element_at(F.transform(F.array(expr), fn), 1)


def _ring_stats(geom: Column) -> Column:
    """Flat array of per-ring summaries: twice the signed area and moments
    (``s``), the ring's first vertex (``o``) and +1 for shells, -1 for holes
    (``w``). Each ring's sums are computed exactly once."""
    return F.flatten(F.transform(geom, lambda part: F.transform(
        part, lambda r, i: F.struct(
            _ring_sums(r).alias("s"), r[0].alias("o"), F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("w")))))


def area(geom) -> Column:
    """Planar shoelace area summed over parts, holes subtracted."""
    if isinstance(geom, str):
        return F.expr(GS.area(GS.ident(geom)))
    return F.aggregate(_ring_stats(_col(geom)), F.lit(0.0), lambda acc, t: acc + t.w * F.abs(t.s.a2) / F.lit(2.0))


def centroid(geom) -> Column:
    """Area-weighted centroid, holes subtracted, as struct(x, y); null for zero area."""
    if isinstance(geom, str):
        return F.expr(GS.centroid(GS.ident(geom)))
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy"))

    def step(acc, t):
        wa = t.w * F.abs(t.s.a2) / F.lit(2.0)
        sg = t.w * F.signum(t.s.a2) / F.lit(6.0)
        return F.struct(
            (acc.w + wa).alias("w"),
            (acc.wx + wa * t.o.x + sg * t.s.mx).alias("wx"),
            (acc.wy + wa * t.o.y + sg * t.s.my).alias("wy"),
        )

    tot = F.aggregate(_ring_stats(_col(geom)), zero, step)
    return let(tot, lambda t: F.when(t.w != 0, F.struct((t.wx / t.w).alias("x"), (t.wy / t.w).alias("y"))))


def area_and_centroid(geom) -> Column:
    """struct(area, x, y) in one pass over the rings."""
    if isinstance(geom, str):
        return F.expr(GS.area_and_centroid(GS.ident(geom)))
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy"))

    def step(acc, t):
        wa = t.w * F.abs(t.s.a2) / F.lit(2.0)
        sg = t.w * F.signum(t.s.a2) / F.lit(6.0)
        return F.struct((acc.w + wa).alias("w"), (acc.wx + wa * t.o.x + sg * t.s.mx).alias("wx"),
                        (acc.wy + wa * t.o.y + sg * t.s.my).alias("wy"))

    tot = F.aggregate(_ring_stats(_col(geom)), zero, step)
    return let(tot, lambda t: F.struct(t.w.alias("area"), F.when(t.w != 0, t.wx / t.w).alias("x"),
                                       F.when(t.w != 0, t.wy / t.w).alias("y")))


def shell_vertex_count(geom, geom_type) -> Column:
    """Vertices of the shell, closing vertex included; 0 for a MultiPolygon."""
    if isinstance(geom, str) and isinstance(geom_type, str):
        return F.expr(GS.shell_vertex_count(GS.ident(geom), GS.ident(geom_type)))
    return F.when(_col(geom_type) == "Polygon", F.coalesce(F.size(_col(geom)[0][0]), F.lit(0))).otherwise(F.lit(0)).cast("long")


# --- UTM (transverse Mercator, Krueger series to sixth order in n) ---------

_N = WGS84_F / (2.0 - WGS84_F)
_E = math.sqrt(WGS84_F * (2.0 - WGS84_F))
_A = EARTH_RADIUS / (1.0 + _N) * (1.0 + _N ** 2 / 4.0 + _N ** 4 / 64.0 + _N ** 6 / 256.0)
# Krueger alpha coefficients, forward projection.
_ALPHA = (
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180 - 127 * _N ** 5 / 288 + 7891 * _N ** 6 / 37800,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440 + 281 * _N ** 5 / 630 - 1983433 * _N ** 6 / 1935360,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140 + 15061 * _N ** 5 / 26880 + 167603 * _N ** 6 / 181440,
    49561 * _N ** 4 / 161280 - 179 * _N ** 5 / 168 + 6601661 * _N ** 6 / 7257600,
    34729 * _N ** 5 / 80640 - 3418889 * _N ** 6 / 1995840,
    212378941 * _N ** 6 / 319334400,
)
# Krueger beta coefficients, inverse projection (used by the Arrow-side inverse).
_BETA = (
    _N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96 - _N ** 4 / 360 - 81 * _N ** 5 / 512 + 96199 * _N ** 6 / 604800,
    _N ** 2 / 48 + _N ** 3 / 15 - 437 * _N ** 4 / 1440 + 46 * _N ** 5 / 105 - 1118711 * _N ** 6 / 3870720,
    17 * _N ** 3 / 480 - 37 * _N ** 4 / 840 - 209 * _N ** 5 / 4480 + 5569 * _N ** 6 / 90720,
    4397 * _N ** 4 / 161280 - 11 * _N ** 5 / 504 - 830251 * _N ** 6 / 7257600,
    4583 * _N ** 5 / 161280 - 108847 * _N ** 6 / 3991680,
    20648693 * _N ** 6 / 638668800,
)


def utm_central_meridian(zone) -> Column:
    return _col(zone).cast("double") * F.lit(6.0) - F.lit(183.0)


def lonlat_to_utm_xy(lon, lat, zone, south) -> tuple[Column, Column]:
    """Forward UTM for one vertex: easting and northing in metres."""
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lon) - utm_central_meridian(zone))
    s = F.sin(phi)
    t = F.sinh(F.atanh(s) - F.lit(_E) * F.atanh(F.lit(_E) * s))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    easting = F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * _A) * eta
    northing = F.lit(UTM_K0 * _A) * xi + F.when(_col(south), F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))
    return easting, northing


def lonlat_to_utm_sql(geom_sql: str, zone_sql: str, south_sql: str) -> str:
    """SQL text of :func:`lonlat_to_utm` for SQL-text arguments."""
    return GS.lonlat_to_utm(geom_sql, zone_sql, south_sql, _ALPHA, UTM_K0 * _A, _E, UTM_FALSE_EASTING,
                            UTM_FALSE_NORTHING_SOUTH)


def lonlat_to_utm(geom, zone, south) -> Column:
    """EPSG:4326 shape to WGS84 UTM ``zone`` (north or south), vertex by vertex.
    With string arguments, ``geom`` is a column name and ``zone`` / ``south``
    are SQL text (for example ``"zone"`` and ``"hemisphere = 'S'"``)."""
    if isinstance(geom, str) and isinstance(zone, str) and isinstance(south, str):
        return F.expr(lonlat_to_utm_sql(GS.ident(geom), zone, south))

    def fn(v):
        e, n = lonlat_to_utm_xy(v.x, v.y, zone, south)
        return _xy(e, n)

    return map_vertices(geom, fn)


def utm_zone_of(lon) -> Column:
    return (F.floor((_col(lon) + F.lit(180.0)) / F.lit(6.0)) + F.lit(1)).cast("long")


# --- WKT --------------------------------------------------------------------


def plain_decimal(x) -> Column:
    """Shortest round-tripping decimal text of a double, never in exponent form.

    Spark renders doubles with the shortest digits but switches to exponent
    form outside [1e-3, 1e7); the digits are shifted into place here.
    """
    if isinstance(x, str):
        return F.expr(GS.plain_decimal(GS.ident(x)))
    s = _col(x).cast("string")
    pat = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pat, 1)
    digits_raw = F.concat(F.regexp_extract(s, pat, 2), F.regexp_extract(s, pat, 3))
    digits = F.regexp_replace(digits_raw, r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    e = F.regexp_extract(s, pat, 4).cast("int")
    nd = F.length(digits)
    neg_exp = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    pos_big = F.concat(sign, digits, F.repeat(F.lit("0"), e + 1 - nd))
    pos_frac = F.concat(sign, F.substr(digits, F.lit(1), e + 1), F.lit("."), F.substr(digits, e + 2))
    expo = F.when(e < 0, neg_exp).when(nd <= e + 1, pos_big).otherwise(pos_frac)
    plain = F.regexp_replace(s, r"\.0$", "")
    return F.when(_col(x).isNull(), F.lit(None).cast("string")).when(s.contains("E"), expo).otherwise(plain)


def _ring_wkt(ring: Column) -> Column:
    return F.concat(
        F.lit("("),
        F.array_join(F.transform(ring, lambda v: F.concat(plain_decimal(v.x), F.lit(" "), plain_decimal(v.y))), ", "),
        F.lit(")"),
    )


def _part_wkt(part: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(part, _ring_wkt), ", "), F.lit(")"))


def polygon_wkt(geom) -> Column:
    """POLYGON for one part, MULTIPOLYGON for several; null for null shapes."""
    if isinstance(geom, str):
        return F.expr(GS.polygon_wkt(GS.ident(geom)))
    g = _col(geom)
    single = F.concat(F.lit("POLYGON "), _part_wkt(g[0]))
    multi = F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(g, _part_wkt), ", "), F.lit(")"))
    return F.when(g.isNull(), F.lit(None).cast("string")).when(F.size(g) == 1, single).otherwise(multi)


def geometry_wkt(geom, geom_type) -> Column:
    """WKT by stored type: points as POINT, polygons as in :func:`polygon_wkt`."""
    g = _col(geom)
    v = g[0][0][0]
    point = F.concat(F.lit("POINT ("), plain_decimal(v.x), F.lit(" "), plain_decimal(v.y), F.lit(")"))
    return F.when(_col(geom_type) == "Point", point).otherwise(polygon_wkt(g))


def box_geometry(xmin, ymin, xmax, ymax) -> Column:
    """Closed rectangle shape from four bound columns."""
    x0, y0, x1, y1 = _col(xmin), _col(ymin), _col(xmax), _col(ymax)
    ring = F.array(_xy(x0, y0), _xy(x1, y0), _xy(x1, y1), _xy(x0, y1), _xy(x0, y0))
    return F.array(F.array(ring))


def is_wkt_polygon(wkt) -> Column:
    """The text is a POLYGON or MULTIPOLYGON with corners, well formed to the end."""
    number = r"[-+]?[0-9]++(?:\.[0-9]*+)?(?:[eE][-+]?[0-9]++)?"
    corner = rf"\s*+{number}(?:\s++{number})++\s*+"
    ring = rf"\s*+\({corner}(?:,{corner})++\)\s*+"
    part = rf"\s*+\({ring}(?:,{ring})*+\)\s*+"
    return F.coalesce(_col(wkt).rlike(rf"^\s*(?i:POLYGON{part}|MULTIPOLYGON\s*\({part}(?:,{part})*+\))\s*$"), F.lit(False))


def parse_wkt_polygon(wkt) -> Column:
    """Parse POLYGON / MULTIPOLYGON WKT text into the nested shape layout."""
    w = F.trim(_col(wkt))
    body = F.regexp_replace(w, r"^(?i)(MULTI)?POLYGON\s*", "")
    is_multi = F.upper(w).startswith("MULTIPOLYGON")
    # Split parts on ")), ((" and rings on "), (".
    inner = F.regexp_replace(F.regexp_replace(body, r"^\(+", ""), r"\)+$", "")
    parts_txt = F.when(is_multi, F.split(inner, r"\)\s*\)\s*,\s*\(\s*\(")).otherwise(F.array(inner))

    def ring_of(txt):
        return F.transform(
            F.split(F.trim(txt), r"\s*,\s*"),
            lambda p: _xy(F.split(F.trim(p), r"\s+")[0].cast("double"), F.split(F.trim(p), r"\s+")[1].cast("double")),
        )

    return F.when(
        w.rlike(r"^(?i)(MULTI)?POLYGON\s*\("),
        F.transform(parts_txt, lambda part: F.transform(F.split(part, r"\)\s*,\s*\("), ring_of)),
    )


def parse_wkt_point(wkt) -> Column:
    """Parse POINT WKT text into a one-vertex shape."""
    m = F.regexp_extract(_col(wkt), r"^\s*(?i)POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)", 1)
    n = F.regexp_extract(_col(wkt), r"^\s*(?i)POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)", 2)
    return F.when(m != "", F.array(F.array(F.array(_xy(m.cast("double"), n.cast("double"))))))


def wkt_bounds(wkt: str) -> tuple[float, float, float, float]:
    """Box of the vertices of a WKT parameter (driver-side, for a literal)."""
    import re

    nums = [float(v) for v in re.findall(r"[-+]?\d+(?:\.\d*)?(?:[eE][-+]?\d+)?", wkt)]
    xs, ys = nums[0::2], nums[1::2]
    return min(xs), min(ys), max(xs), max(ys)
