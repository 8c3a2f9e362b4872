"""Squaring-up keeps every row, keeps rings valid and preserves area."""

import math

from pyspark.sql import functions as F
from inventa.plans import jobs as J


def test_every_row_is_kept_and_rings_stay_closed(spark, small):
    r = J._regularized_structures(spark, small)
    n_in = J.read_table(spark, small, "structures").count()
    rows = r.select("geometry", "regularized", "utm_before", "utm_after").collect()
    assert len(rows) == n_in
    for row in rows:
        for part in row.geometry:
            for ring in part:
                assert ring[0] == ring[-1]
    a = J.run_area_preservation(spark, small).first()
    assert a.buildings_in == n_in
    assert a.area_change_mean_pct < 3.0


def test_orthogonality_counts_axis_aligned_edges(spark):
    sq = [[[{"x": 0.0, "y": 0.0}, {"x": 0.001, "y": 0.0}, {"x": 0.001, "y": 0.001}, {"x": 0.0, "y": 0.001},
            {"x": 0.0, "y": 0.0}]]]
    df = spark.createDataFrame([("b", "p", "R", "Polygon", sq), ("m", "p", "R", "MultiPolygon", sq + sq)],
                               "structure_id string, parcel_id string, region string, geom_type string, "
                               "geometry array<array<array<struct<x:double,y:double>>>>")
    df = df.withColumn("geometry", F.transform("geometry", lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: F.struct((v.x + 151.0).alias("x"), (v.y - 33.0).alias("y"))))))
    got = {r.structure_id: (r.n_edges, r.pct) for r in J.REG.orthogonality(df, "region").collect()}
    assert got["m"] == (0, 0.0)
    assert got["b"][0] == 4
