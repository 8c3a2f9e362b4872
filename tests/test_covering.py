"""Filtering by an area's covering equals testing every shape against the whole area."""

import math
import random

from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.functions import kernels as K
from inventa.operators import spatial as S

# Shapes are made up.
SHAPE = "array<array<array<struct<x:double,y:double>>>>"


def _rows(shape):
    return [[[{"x": x, "y": y} for x, y in zip(*ring)] for ring in part] for part in shape]


def _star(cx, cy, low, high, corners):
    turn = [2 * math.pi * i / corners for i in range(corners)] + [0.0]
    reach = [high if i % 2 else low for i in range(corners)] + [low]
    return [cx + r * math.cos(t) for r, t in zip(reach, turn)], [cy + r * math.sin(t) for r, t in zip(reach, turn)]


def _box(x, y, w, h):
    return [[([x, x + w, x + w, x, x], [y, y, y + h, y + h, y])]]


def test_equals_testing_every_shape(spark):
    areas = {1: [[_star(0.1, 0.1, 0.2, 0.9, 24), _star(0.1, 0.1, 0.05, 0.12, 6)]],  # concave, with a hole
             2: [[_star(-0.5, 0.4, 0.1, 0.1, 40)], [_star(0.9, -0.7, 0.01, 0.02, 8)]],  # two parts
             3: _box(0.0, 0.0, 0.5, 0.25)}  # its sides lie on the grid
    rnd = random.Random(4)
    shapes = [_box(rnd.uniform(-1.2, 1.2), rnd.uniform(-1.2, 1.2), s * rnd.random(), s * rnd.random())
              for s in (1e-4, 1e-3, 0.02, 0.3, 3.0) for _ in range(500)] + [_box(0.5, 0.1, 0.01, 0.01), _box(-0.01, 0.0, 0.01, 0.01), _box(0.51, 0.1, 0.01, 0.01)]
    layer = spark.createDataFrame([(i, _rows(s)) for i, s in enumerate(shapes)] + [(-1, None)], f"id long, geometry {SHAPE}").withColumns(G.bounds("geometry"))
    aois = spark.createDataFrame([(i, _rows(a)) for i, a in areas.items()], f"aoi_ordinal long, geometry {SHAPE}").withColumns(G.bounds("geometry"))
    got = sorted((r.aoi_ordinal, r.id) for r in S.filter_by_aoi(layer, aois).select("aoi_ordinal", "id").collect())
    assert got == sorted((a, i) for a, area in areas.items() for i, s in enumerate(shapes) if K.intersects(s, area, S.TOUCH_TOL_DEG))


def test_most_rows_need_no_outline(spark):
    aois = spark.createDataFrame([(1, _rows(_box(0.0, 0.0, 2.0, 2.0)))], f"aoi_ordinal long, geometry {SHAPE}").withColumns(G.bounds("geometry"))
    cells = S.aoi_windows(aois).cells.where("level = 0")
    assert cells.where(F.col("outline").isNull()).count() > 0.9 * cells.count()
