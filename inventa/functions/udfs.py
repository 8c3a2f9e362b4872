"""Arrow-batched UDFs over the exact geometry kernel.

Each UDF receives whole Arrow batches of candidate pairs (never single rows)
and returns one value per pair. They are meant to run only after a box or
grid join has cut the pairs down to those whose bounds meet.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from inventa.functions import kernels as K
from inventa.functions import shapes as SH
from inventa.session import ship_package


def _scalar(arr, default):
    if arr is None or len(arr) == 0:
        return default
    v = arr[0].as_py()
    return default if v is None else v


@arrow_udf(T.BooleanType())
def _intersects_udf(a: pa.Array, b: pa.Array, tol: pa.Array) -> pa.Array:
    return pa.array(SH.intersect(SH.Rings.of(a), SH.Rings.of(b), float(_scalar(tol, 0.0))))


@arrow_udf(T.DoubleType())
def _overlap_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    unknown = pc.or_(a.is_null(), b.is_null()).to_numpy(zero_copy_only=False)
    return pa.array(SH.overlap_areas(SH.Rings.of(a), SH.Rings.of(b)), mask=unknown)


@arrow_udf(T.BooleanType())
def _contains_udf(p: pa.Array, f: pa.Array, tol: pa.Array) -> pa.Array:
    t = float(_scalar(tol, 0.0))
    gp = K.decode_geoms(p)
    gf = K.decode_geoms(f)
    return pa.array([K.contains(x, y, t) if x is not None and y is not None else False
                     for x, y in zip(gp, gf)], type=pa.bool_())


@arrow_udf(T.DoubleType())
def _distance_udf(g: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    gg = K.decode_geoms(g)
    xs = x.to_pylist()
    ys = y.to_pylist()
    return pa.array([K.distance_to_point(geom, px, py) if geom is not None and px is not None and py is not None
                     else None for geom, px, py in zip(gg, xs, ys)], type=pa.float64())


@arrow_udf(T.BooleanType())
def _point_in_udf(g: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    gg = K.decode_geoms(g)
    xs = x.to_pylist()
    ys = y.to_pylist()
    return pa.array([bool(K.point_in_geom(px, py, geom, 0.0)) if geom is not None and px is not None and py is not None
                     else False for geom, px, py in zip(gg, xs, ys)], type=pa.bool_())


@arrow_udf(T.BooleanType())
def _self_crossing_udf(g: pa.Array) -> pa.Array:
    gg = K.decode_geoms(g)
    out = []
    for geom in gg:
        if geom is None:
            out.append(False)
            continue
        out.append(any(K.ring_self_crosses(xs, ys) for part in geom for xs, ys in part))
    return pa.array(out, type=pa.bool_())


@arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in ("overlap", "area", "x", "y")]))
def _footprint_overlap_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    ra = SH.Rings.of(a)
    area, x, y = SH.areas(ra)
    unknown = a.is_null().to_numpy(zero_copy_only=False)
    apart = unknown | b.is_null().to_numpy(zero_copy_only=False)
    columns = ((SH.overlap_areas(ra, SH.Rings.of(b)), apart), (area, unknown), (x, area == 0), (y, area == 0))
    return pa.StructArray.from_arrays([pa.array(v, mask=m) for v, m in columns], names=["overlap", "area", "x", "y"])


def st_intersects(a, b, tol: float = 0.0) -> Column:
    """Closed areas of two shapes share a point (within ``tol``)."""
    ship_package()
    return _intersects_udf(a, b, F.lit(float(tol)))


def st_overlap_area(a, b) -> Column:
    """Area of the intersection of two polygonal shapes, holes excluded."""
    ship_package()
    return _overlap_udf(a, b)


def st_footprint_overlap(a, b) -> Column:
    """struct(overlap, area, x, y): the area that ``a`` shares with ``b``, and its own area and centroid."""
    ship_package()
    return _footprint_overlap_udf(a, b)


def st_contains(p, f, tol: float = 0.0) -> Column:
    """``p`` contains ``f``: all of ``f`` in ``p``'s closed area, some of it inside."""
    ship_package()
    return _contains_udf(p, f, F.lit(float(tol)))


def st_distance_to_point(g, x, y) -> Column:
    """Planar distance from a point to a shape's closed area (0 inside)."""
    ship_package()
    return _distance_udf(g, x, y)


def st_covers_point(g, x, y) -> Column:
    """Point lies in the closed area of the shape (boundary included)."""
    ship_package()
    return _point_in_udf(g, x, y)


def st_self_crossing(g) -> Column:
    """Some ring has two non-adjacent edges sharing a point."""
    ship_package()
    return _self_crossing_udf(g)
