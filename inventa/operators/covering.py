"""Areas of interest as grid cells, so that most rows need no exact test.

A shape is looked up by one key: the cell that holds the lower left corner of its box,
on the finest grid whose cells are larger than the box. It then lies in a window of
two by two cells. For each such window that meets an area, the covering says whether
the area fills it. If so, the shape is in the area; if not, it is tested against the
part of the area's outline in the window, which has few corners however long the
outline is.
"""

from __future__ import annotations

from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventa.functions import kernels as K
from inventa.session import materialize, ship_package

#: Side of the smallest cells in degrees. Powers of two divide without rounding.
CELL_DEG = 2.0 ** -7
#: Each grid has cells this many times as wide as those of the next finer one.
GROWTH = 4
LEVELS = 9
#: Cells of the finest grid; areas that take more get wider cells.
MOST_CELLS = 250_000
# Windows are cut a little wider, so that the cut itself is never taken for an outline.
_MARGIN = 0.01
_GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"


def cell_size(boxes: list) -> float:
    """The side of the smallest cells for areas with these boxes."""
    cell = CELL_DEG
    while sum(((b[2] - b[0]) / cell + 2) * ((b[3] - b[1]) / cell + 2) for b in boxes) > MOST_CELLS:
        cell *= 2
    return cell


def window_key(cell: float) -> list[Column]:
    """``level``, ``cx`` and ``cy`` of a row with bounds in degrees."""
    sizes = [cell * GROWTH ** k for k in range(LEVELS)]
    span = "greatest(xmax - xmin, ymax - ymin)"
    pick = lambda values: "CASE " + " ".join(f"WHEN {span} < {s!r}D THEN {v}" for s, v in zip(sizes[:-1], values)) + f" ELSE {values[-1]} END"
    side = pick([f"{s!r}D" for s in sizes])
    return [F.expr(pick(range(LEVELS))).alias("level"), *(F.expr(f"CAST(floor({low} / {side}) AS BIGINT)").alias(c) for c, low in (("cx", "xmin"), ("cy", "ymin")))]


def _cut(ring: list[tuple], axis: int, limit: float, sign: int) -> list[tuple]:
    """The part of a ring (its first corner not repeated) where ``sign * (coordinate - limit)`` isn't negative."""
    out = []
    for here, there in zip(ring, ring[1:] + ring[:1]):
        a, b = sign * (here[axis] - limit), sign * (there[axis] - limit)
        if a >= 0:
            out.append(here)
        if (a >= 0) != (b >= 0):
            share = a / (a - b)
            out.append((here[0] + share * (there[0] - here[0]), here[1] + share * (there[1] - here[1])))
    return out


def _strip(rings: list[list[list[tuple]]], axis: int, low: float, high: float) -> list[list[list[tuple]]]:
    """The part of a shape between two parallels to an axis; parts without a shell are left out."""
    cut = [[_cut(_cut(ring, axis, low, 1), axis, high, -1) for ring in part] for part in rings]
    return [[ring for ring in part if ring] for part in cut if part[0]]


def cover(geom: list, cell: float) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, list]]]:
    """Windows of two by two cells that meet a shape, by their lower left cell: runs ``(cy, first cx,
    last cx)`` of windows that it fills, and ``(cx, cy, part of the shape)`` for the others."""
    edges = np.array(list(K._edges(geom)))
    pieces = np.maximum(1, np.ceil(np.abs(edges[:, 2:] - edges[:, :2]).max(1) / cell)).astype(int)
    at = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, step = np.repeat(edges[:, :2], pieces, 0), np.repeat((edges[:, 2:] - edges[:, :2]) / pieces[:, None], pieces, 0)
    a, b = start + step * at[:, None], start + step * (at[:, None] + 1)
    low = np.ceil((np.minimum(a, b) - cell * _MARGIN) / cell - 2).astype(np.int64)
    high = np.floor((np.maximum(a, b) + cell * _MARGIN) / cell).astype(np.int64)
    met = set()
    for dx in range(5):
        for dy in range(5):
            cells = low + (dx, dy)
            met.update(map(tuple, cells[(cells <= high).all(1)].tolist()))
    runs, parts, pad = [], [], cell * _MARGIN
    for (cy, cx), (next_y, next_x) in pairwise([*sorted((y, x) for x, y in met), (None, None)]):
        if next_y == cy and next_x > cx + 1 and K.point_in_geom((cx + 2) * cell, (cy + 1) * cell, geom):
            runs.append((cy, cx + 1, next_x - 1))
    rings = [[list(zip(xs, ys))[:-1 if (xs[0], ys[0]) == (xs[-1], ys[-1]) else None] for xs, ys in part if xs] for part in geom]
    for cx, column in groupby(sorted(met), key=itemgetter(0)):
        strip = _strip(rings, 0, cx * cell - pad, (cx + 2) * cell + pad)
        for _, cy in column:
            if part := _strip(strip, 1, cy * cell - pad, (cy + 2) * cell + pad):
                parts.append((cx, cy, [[tuple(map(list, zip(*ring, ring[0]))) for ring in rings] for rings in part]))
    return runs, parts


def aoi_covering(aois: DataFrame, cell: float) -> DataFrame:
    """``level, cx, cy, aoi_ordinal`` of every window that meets an area, and its ``outline`` there; null if the area fills the window."""
    ship_package(aois.sparkSession)

    def windows(batches):
        for batch in batches:
            for ordinal, geom in zip(batch.column(0).to_pylist(), K.decode_geoms(batch.column(1))):
                for level in range(LEVELS if geom else 0):
                    runs, parts = cover(geom, cell * GROWTH ** level)
                    rows = [(x, x, y, part) for x, y, part in parts] + [(x0, x1, y, None) for y, x0, x1 in runs]
                    first, last, cy, outline = zip(*rows) if rows else [()] * 4
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([level] * len(rows), pa.int32()), pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(cy, pa.int64()),
                         pa.array([ordinal] * len(rows), pa.int64()), K.encode_geoms(outline)], ["level", "first", "last", "cy", "aoi_ordinal", "outline"])

    shapes = aois.select(F.col("aoi_ordinal").cast("long"), "geometry").repartition(aois.sparkSession.sparkContext.defaultParallelism, "aoi_ordinal")
    found = shapes.mapInArrow(windows, f"level int, first long, last long, cy long, aoi_ordinal long, outline {_GEOMETRY}")
    return materialize(found, "aoi-windows").select("level", F.explode(F.sequence("first", "last")).alias("cx"), "cy", "aoi_ordinal", "outline")
