"""The grid join equals a cross join, and the AOI filter equals brute force."""

import os
import random

import pytest

from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.functions import udfs as U
from inventa.operators import spatial as S
from inventa.plans import inventory as INV
from inventa.sources.tables import read_table


def _boxes(spark, n, seed, size):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x, y = rnd.uniform(0, 10), rnd.uniform(0, 10)
        w, h = rnd.uniform(0, size), rnd.uniform(0, size)
        rows.append((i, x, y, x + w, y + h))
    # A few exact repeats and boxes that only touch.
    rows.append((n, 1.0, 1.0, 2.0, 2.0))
    rows.append((n + 1, 2.0, 2.0, 3.0, 3.0))
    return spark.createDataFrame(rows, "id long, xmin double, ymin double, xmax double, ymax double")


def test_grid_join_equals_cross_join_at_any_cell_size(spark):
    left, right = _boxes(spark, 120, 1, 2.0), _boxes(spark, 80, 2, 4.0)
    want = {
        (a.id, b.id)
        for a in left.collect() for b in right.collect()
        if a.xmax >= b.xmin and a.xmin <= b.xmax and a.ymax >= b.ymin and a.ymin <= b.ymax
    }
    for cell, max_cells in ((0.3, None), (0.3, 4), (0.05, 16), (1.0, 1), (7.0, None)):
        got = S.box_pairs(left, right, cell, max_cells=max_cells).select("l_id", "r_id").collect()
        assert len(got) == len(set(got)), "a pair was emitted twice"
        assert {(r.l_id, r.r_id) for r in got} == want


def test_aoi_filter_equals_brute_force(spark, small):
    aois = INV.load_aois(spark, small)
    got = INV.aoi_layers(spark, small, aois=aois, with_roof=False, with_parcels=False).structures
    st = read_table(spark, small, "structures").withColumn("geometry", G.mercator_to_lonlat("geometry"))
    every = st.crossJoin(aois.select("aoi_ordinal", F.col("geometry").alias("ag")))
    want = every.where(U.st_intersects(F.col("geometry"), F.col("ag"), 1e-10))
    cols = ["aoi_ordinal", "structure_id", "parcel_id", "region"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parcel_filter_includes_parcels_holding_the_whole_aoi(spark, data_dir, folder):
    small = os.path.join(data_dir, folder)
    if not os.path.isdir(small):
        pytest.skip(f"no {folder} tables")
    aois = INV.load_aois(spark, small)
    got = INV.aoi_layers(spark, small, aois=aois, with_roof=False, with_structures=False).parcels
    pa = read_table(spark, small, "parcels").where(F.col("geometry").isNotNull())
    want = pa.crossJoin(aois.select("aoi_ordinal", F.col("geometry").alias("ag"))).where(
        U.st_intersects(F.col("geometry"), F.col("ag"), 1e-10))
    cols = ["aoi_ordinal", "parcel_id", "region"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_near_point_is_a_true_circle(spark):
    def sq(x0, y0, x1, y1):
        x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
        return [[[{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]]]

    rows = [("in", sq(0, 0, 1, 1)), ("side", sq(1.5, 0, 2, 1)), ("corner", sq(1.4, 0.95, 2, 2))]
    df = spark.createDataFrame(rows, "id string, geometry array<array<array<struct<x:double,y:double>>>>")
    df = df.withColumns(G.bounds("geometry"))
    got = {r.id: r.distance for r in S.near_point(df, 1.0, 0.5, 0.55).collect()}
    # The corner box is within the square box of radius 0.55 but not the circle.
    assert set(got) == {"in", "side"}
    assert got["in"] == 0.0 and abs(got["side"] - 0.5) < 1e-12
