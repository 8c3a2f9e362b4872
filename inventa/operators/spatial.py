"""Spatial joins written with ordinary DataFrame operations.

The pattern is a partition-based spatial join (Patel and DeWitt, 1996):

1. each side's box is exploded to the grid cells it covers;
2. the two sides are equi-joined on the cell (plus any extra keys) and
   box overlap is checked in the JVM;
3. a pair is kept only in the cell holding the lower-left corner of the two
   boxes' intersection (Dittrich and Seeger, 2000), so pairs spanning
   several cells appear once without a shuffle;
4. the exact predicate runs, Arrow-batched, on what is left.

Because the join key is the cell, Spark hash-partitions both sides by cell
and AQE can split a hot cell.

Areas of interest are joined by a covering instead, which decides most rows
without an exact test; it is broadcast only when its size is below a bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.functions import geosql as GS
from inventa.functions import udfs as U
from inventa.operators import covering as C

# Default grid cell sizes.
FEATURE_CELL_DEG = 0.001
FEATURE_CELL_M = 100.0
# Contacts closer than this count as touching (degrees / metres).
TOUCH_TOL_DEG = 1e-10
TOUCH_TOL_M = 1e-7
# Largest covering of AOIs, in rows and corners, that is broadcast instead of shuffled.
BROADCAST_CELL_LIMIT = 2_000_000
# Boxes spanning more grid cells than this are joined on a grid this many
# times coarser, so one huge shape never explodes into a huge number of rows.
MAX_CELLS_PER_SHAPE = 64
COARSE_FACTOR = 16
# AOI boxes that begin in the same tile of this many degrees are pushed to the
# scan as one hull.
PUSHED_TILE_DEG = 2.0
# Web Mercator ends here; a box that reaches it has no bound on that side.
MERCATOR_MAX_LAT = 85.0


def _boxes_meet(l: str, r: str) -> F.Column:
    return F.expr(f"{l}xmax >= {r}xmin AND {l}xmin <= {r}xmax AND {l}ymax >= {r}ymin AND {l}ymin <= {r}ymax")


def _prefix(df: DataFrame, p: str, keep=()) -> DataFrame:
    return df.toDF(*[c if c in keep else p + c for c in df.columns])


def _explode_levels(df: DataFrame, prefix: str, levels: str) -> DataFrame:
    """One row per (level, grid cell at that level's size) the box covers;
    ``levels`` is SQL text of an array of struct(level, size)."""
    d = df.withColumn("_lv", F.expr(f"explode({levels})"))
    d = d.withColumn("cx", F.expr(f"explode(sequence(floor({prefix}xmin / _lv.size), floor({prefix}xmax / _lv.size)))"))
    d = d.withColumn("cy", F.expr(f"explode(sequence(floor({prefix}ymin / _lv.size), floor({prefix}ymax / _lv.size)))"))
    return d.withColumn("lvl", F.expr("_lv.level")).withColumn("_size", F.expr("_lv.size")).drop("_lv")


def _level(name: str, size: float) -> str:
    return f"named_struct('level', '{name}', 'size', {float(size)!r}D)"


def _spanned_sql(prefix: str, cell: float) -> str:
    c = f"{float(cell)!r}D"
    return (f"((floor({prefix}xmax / {c}) - floor({prefix}xmin / {c}) + 1) * "
            f"(floor({prefix}ymax / {c}) - floor({prefix}ymin / {c}) + 1))")


def box_pairs(left: DataFrame, right: DataFrame, cell: float, keys=(), broadcast_right: bool = False,
              max_cells: int | None = MAX_CELLS_PER_SHAPE) -> DataFrame:
    """Pairs of rows whose boxes meet, each pair once.

    Both inputs need ``xmin, ymin, xmax, ymax``. Output columns are the left
    columns prefixed ``l_`` and the right ones prefixed ``r_``; ``keys`` are
    extra equi-join columns present on both sides (kept unprefixed).

    A box spanning more than ``max_cells`` grid cells (a rural lot, a whole
    suburb) would explode into that many rows, so cells come in three
    levels joined in one equi-join: small boxes meet on the fine grid
    (``F``); a big left box meets every right box on a grid
    ``COARSE_FACTOR`` times coarser (``LB``); a small left box meets big right
    boxes on that coarse grid (``RB``). Each pair is found at exactly one
    level, and within a level only in the cell holding the lower-left corner
    of the two boxes' intersection. ``max_cells=None`` keeps one level, for
    small broadcast sides whose explosion is bounded by a checked count.
    """
    keys = list(keys)
    lp = _prefix(left, "l_", keys)
    rp = _prefix(right, "r_", keys)
    fine = _level("F", cell)
    if max_cells is None:
        l_levels = r_levels = f"array({fine})"
    else:
        lb, rb = _level("LB", cell * COARSE_FACTOR), _level("RB", cell * COARSE_FACTOR)
        l_big = f"{_spanned_sql('l_', cell)} > {int(max_cells)}"
        r_big = f"{_spanned_sql('r_', cell)} > {int(max_cells)}"
        l_levels = f"CASE WHEN {l_big} THEN array({lb}) ELSE array({fine}, {rb}) END"
        r_levels = f"CASE WHEN {r_big} THEN array({lb}, {rb}) ELSE array({fine}, {lb}) END"
    lx = _explode_levels(lp, "l_", l_levels)
    rx = _explode_levels(rp, "r_", r_levels).drop("_size")
    if broadcast_right:
        rx = F.broadcast(rx)
    j = lx.join(rx, keys + ["lvl", "cx", "cy"])
    ref_ok = F.expr("floor(greatest(l_xmin, r_xmin) / _size) = cx AND floor(greatest(l_ymin, r_ymin) / _size) = cy")
    j = j.where(_boxes_meet("l_", "r_") & ref_ok)
    return j.drop("cx", "cy", "lvl", "_size")


BOUND_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
_MISSING_BOUNDS = "(xmin IS NULL OR ymin IS NULL OR xmax IS NULL OR ymax IS NULL)"


def fill_bounds(df: DataFrame) -> DataFrame:
    """Recompute any missing stored bound from the geometry (bounds are not
    promised for every layer); present bounds are kept as they are."""
    b = GS.bounds("`geometry`")
    return df.withColumns({c: F.expr(f"coalesce({c}, {b[c]})") for c in BOUND_COLUMNS})


def structures_in_degrees(structures: DataFrame) -> DataFrame:
    """Footprint bounds in degrees (the transform is monotone, so stored
    bounds map directly); geometry is converted later, on candidates only."""
    return structures.withColumns({
        "xmin": F.expr(GS.merc_x_to_lon("xmin")), "xmax": F.expr(GS.merc_x_to_lon("xmax")),
        "ymin": F.expr(GS.merc_y_to_lat("ymin")), "ymax": F.expr(GS.merc_y_to_lat("ymax")),
    })


def prefilter_aoi_boxes(layer: DataFrame, aoi_boxes: list, metres: bool) -> DataFrame:
    """Push the AOI boxes to the layer scan as range predicates on the stored
    bounds, so Parquet skips row groups far from every AOI. ``aoi_boxes`` is
    the small list of ``(xmin, ymin, xmax, ymax)`` in degrees."""
    if not aoi_boxes:
        return layer.where(F.lit(False))
    tiles: dict = {}
    for b in aoi_boxes:
        tiles.setdefault((b[0] // PUSHED_TILE_DEG, b[1] // PUSHED_TILE_DEG), []).append(b)
    conds = []
    for boxes in tiles.values():
        x0, y0 = (min(b[i] for b in boxes) for i in (0, 1))
        x1, y1 = (max(b[i] for b in boxes) for i in (2, 3))
        south, north = not metres or y0 > -MERCATOR_MAX_LAT, not metres or y1 < MERCATOR_MAX_LAT
        if metres:
            x0, y0 = G.lonlat_point_to_mercator(x0, y0 if south else 0.0)
            x1, y1 = G.lonlat_point_to_mercator(x1, y1 if north else 0.0)
            pad = 1e-6 * max(abs(x0), abs(x1), abs(y0), abs(y1), 1.0)
            x0, y0, x1, y1 = x0 - pad, y0 - pad, x1 + pad, y1 + pad
        sides = [f"xmax >= {x0!r}D", f"xmin <= {x1!r}D"] + [f"ymax >= {y0!r}D"] * south + [f"ymin <= {y1!r}D"] * north
        conds.append(f"({' AND '.join(sides)})")
    # Rows without stored bounds cannot be pruned; they go to the exact test.
    return fill_bounds(layer.where(F.expr(" OR ".join(conds + [_MISSING_BOUNDS]))))


def near_bounds(layer: DataFrame, aoi_boxes: list, metres: bool) -> DataFrame:
    """The bounds alone of the rows that :func:`prefilter_aoi_boxes` keeps. Outlines
    are read only for rows without stored bounds."""
    stored = layer.where(f"NOT {_MISSING_BOUNDS}").withColumn("geometry", F.lit(None).cast(layer.schema["geometry"].dataType))
    parts = (prefilter_aoi_boxes(rows, aoi_boxes, metres).select(*BOUND_COLUMNS) for rows in (stored, layer.where(_MISSING_BOUNDS)))
    return DataFrame.unionByName(*parts)


def aoi_box_list(aois: DataFrame) -> list:
    """Bounds of the AOIs: a small, bounded list (one entry per AOI)."""
    return [(r.xmin, r.ymin, r.xmax, r.ymax) for r in aois.select("xmin", "ymin", "xmax", "ymax").collect()
            if r.xmin is not None]


@dataclass(frozen=True)
class AoiWindows:
    """The covering of some areas (see :mod:`inventa.operators.covering`), made once for all layers."""

    cells: DataFrame
    cell: float
    small: bool


def aoi_windows(aois: DataFrame, boxes: list | None = None) -> AoiWindows:
    cell = C.cell_size(aoi_box_list(aois) if boxes is None else boxes)
    cells = C.aoi_covering(aois, cell)
    size = cells.agg(F.count("*") + F.sum(F.coalesce(F.size(F.flatten(F.flatten("outline"))), F.lit(0)))).first()[0] or 0
    return AoiWindows(cells, cell, size <= BROADCAST_CELL_LIMIT)


def near_areas(layer: DataFrame, windows: AoiWindows) -> DataFrame:
    """Rows of ``layer`` (bounds in degrees) in windows that areas meet, with ``aoi_ordinal`` and the area's ``outline`` there."""
    cells = F.broadcast(windows.cells) if windows.small else windows.cells
    return layer.select("*", *C.window_key(windows.cell)).join(cells, ["level", "cx", "cy"])


def filter_by_aoi(layer: DataFrame, aois: DataFrame, metres: bool = False, tol: float = TOUCH_TOL_DEG,
                  windows: AoiWindows | None = None) -> DataFrame:
    """Rows of ``layer`` whose shape meets an AOI polygon, one row per AOI met.

    For a metre layer (EPSG:3857) the bounds are mapped to degrees first and
    the geometry is converted only for candidates. The result is always
    in degrees: ``geometry`` and bounds are replaced, ``aoi_ordinal`` is
    added, and nothing is clipped. Only rows near an AOI's outline are tested
    in Python; for the others no geometry is sent there.
    """
    windows = windows or aoi_windows(aois)
    if metres:
        layer = structures_in_degrees(layer)
    near = near_areas(layer, windows)
    if metres:
        near = near.withColumn("geometry", G.mercator_to_lonlat("geometry"))
    tested = U.st_intersects(F.when(F.col("outline").isNotNull(), F.col("geometry")), F.col("outline"), tol)
    return near.where(F.col("outline").isNull() | tested).select("aoi_ordinal", *layer.columns)


def feature_hits(buildings: DataFrame, features: DataFrame, layers: dict, keys=("aoi_ordinal",),
                 cell: float = FEATURE_CELL_DEG, tol: float = TOUCH_TOL_DEG) -> DataFrame:
    """The rows of :func:`flag_features` of buildings that meet a feature."""
    keys = list(keys)
    feats = features.where(F.col("layer").isin(list(layers.values()))).select(
        *keys, "feature_id", "layer", "geometry", "xmin", "ymin", "xmax", "ymax"
    )
    blds = buildings.select(*keys, "structure_id", "geometry", "xmin", "ymin", "xmax", "ymax")
    pairs = box_pairs(blds, feats, cell, keys)
    hits = pairs.where(U.st_intersects(F.col("l_geometry"), F.col("r_geometry"), tol))
    aggs = []
    for prefix, name in layers.items():
        is_l = F.col("r_layer") == name
        aggs.append(F.bool_or(is_l).alias(f"has_{prefix}"))
        aggs.append(F.count_distinct(F.when(is_l, F.col("r_feature_id"))).alias(f"n_{prefix}"))
    return hits.groupBy(*keys, F.col("l_structure_id").alias("structure_id")).agg(*aggs)


def with_hits(buildings: DataFrame, hits: DataFrame, layers: dict, keys=("aoi_ordinal",)) -> DataFrame:
    """``buildings`` with the columns of :func:`feature_hits`; false and 0 for those without a feature."""
    fills = {}
    for prefix in layers:
        fills[f"has_{prefix}"] = F.coalesce(F.col(f"has_{prefix}"), F.lit(False))
        fills[f"n_{prefix}"] = F.coalesce(F.col(f"n_{prefix}"), F.lit(0)).cast("long")
    return buildings.join(hits, [*keys, "structure_id"], "left").withColumns(fills)


def flag_features(buildings: DataFrame, features: DataFrame, layers: dict, keys=("aoi_ordinal",),
                  cell: float = FEATURE_CELL_DEG, tol: float = TOUCH_TOL_DEG) -> DataFrame:
    """Existence join: per building, whether any feature of each named layer
    meets its footprint, and how many distinct ones.

    ``buildings``: keys, ``structure_id``, ``geometry``, bounds.
    ``features``: keys, ``feature_id``, ``layer``, ``geometry``, bounds.
    ``layers``: output prefix -> layer name, e.g. ``{"solar": "solar_panels"}``.
    Returns one row per building with ``has_<prefix>`` and ``n_<prefix>``; a
    building with no feature gets false and 0. Never multiplies rows.
    """
    hits = feature_hits(buildings, features, layers, keys, cell, tol)
    return with_hits(buildings.select(*keys, "structure_id"), hits, layers, keys)


def join_contains(parcels: DataFrame, features: DataFrame, cell: float = FEATURE_CELL_DEG,
                  tol: float = TOUCH_TOL_DEG) -> DataFrame:
    """One row per parcel row and feature it contains (boundary points are not
    inside). Both inputs in degrees with bounds; columns prefixed ``l_`` for
    parcels and ``r_`` for features."""
    pairs = box_pairs(fill_bounds(parcels), fill_bounds(features), cell)
    return pairs.where(U.st_contains(F.col("l_geometry"), F.col("r_geometry"), tol))


def near_point(layer: DataFrame, x: float, y: float, radius: float) -> DataFrame:
    """Rows within ``radius`` of a point, with ``distance`` (0 inside).

    The box expanded by the radius is pushed to the scan first; the exact
    distance runs only on rows inside it.
    """
    box = (f"(xmin <= {x + radius!r}D AND xmax >= {x - radius!r}D AND ymin <= {y + radius!r}D "
           f"AND ymax >= {y - radius!r}D)")
    cand = layer.where(F.expr(f"geometry IS NOT NULL AND ({box} OR {_MISSING_BOUNDS})"))
    d = cand.withColumn("distance", U.st_distance_to_point(F.col("geometry"), F.lit(float(x)), F.lit(float(y))))
    return d.where(F.col("distance") <= F.lit(float(radius)))


def rows_meeting(layer: DataFrame, features: DataFrame, key: str, cell: float, tol: float) -> DataFrame:
    """Rows of ``layer`` whose shape meets at least one feature, each row once
    (repeated rows stay repeated). Rows sharing ``key`` share their shape.

    The grid join finds candidate pairs; only the distinct keys with a hit
    travel back, and a semi-join keeps the matching rows of ``layer``.
    """
    shapes = layer.select(key, "geometry", "xmin", "ymin", "xmax", "ymax")
    feats = features.select("geometry", "xmin", "ymin", "xmax", "ymax")
    pairs = box_pairs(shapes, feats, cell)
    hit = pairs.where(U.st_intersects(F.col("l_geometry"), F.col("r_geometry"), tol)).select(
        F.col("l_" + key).alias(key)).distinct()
    return layer.join(hit, key, "left_semi")
