"""Parcels match the collection whose boundary holds them and whose window is nearest."""

import datetime as dt

from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.operators import imagery as IM

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def square(x0, y0, x1, y1):
    return [[[{"x": float(x0), "y": float(y0)}, {"x": float(x1), "y": float(y0)}, {"x": float(x1), "y": float(y1)},
              {"x": float(x0), "y": float(y1)}, {"x": float(x0), "y": float(y0)}]]]


def test_window_rules_and_ties(spark):
    # Made-up collections: A and B cover the same area with different windows; C is elsewhere.
    colls = spark.createDataFrame([
        ("A", square(0, 0, 10, 10), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31)),
        ("B", square(0, 0, 10, 10), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 11)),
        ("C", square(20, 20, 30, 30), dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31)),
        ("D", square(0, 0, 10, 10), None, dt.datetime(2024, 1, 31)),
    ], f"collection string, geometry {GEOM}, first_capture_date timestamp, last_capture_date timestamp")
    colls = colls.withColumns(G.bounds("geometry"))
    parcels = spark.createDataFrame([
        ("inside_a", "NSW", 5.0, 5.0, "2024-01-15"),     # inside A's window: gap 0
        ("near_b", "NSW", 5.0, 5.0, "2024-03-20"),       # 9 days after B, 49 after A
        ("sixty", "NSW", 5.0, 5.0, "2024-05-01"),        # 51 days after B: 60day
        ("too_far", "NSW", 5.0, 5.0, "2024-07-01"),      # beyond 60 days of both
        ("edge", "QLD", 10.0, 5.0, "2024-01-20"),        # on the boundary: holds
        ("outside", "NSW", 15.0, 15.0, "2024-01-15"),    # no collection holds it
        ("bad_date", "NSW", 5.0, 5.0, "15/01/2024"),     # not YYYY-MM-DD: no match
    ], "parcel_id string, region string, longitude double, latitude double, image_date string")
    got = {r.parcel_id: r for r in IM.match_imagery(parcels, colls).collect()}
    assert got["inside_a"].collection == "A" and got["inside_a"].match_method == "30day"
    assert got["inside_a"].midpoint == dt.date(2024, 1, 16) and got["inside_a"].date_diff_days == -1
    assert got["near_b"].collection == "B" and got["near_b"].match_method == "30day"
    assert got["sixty"].collection == "B" and got["sixty"].match_method == "60day"
    assert got["edge"].collection == "A"
    for p in ("too_far", "outside", "bad_date"):
        assert got[p].collection is None and got[p].match_method == "" and got[p].date_diff_days is None
    assert len(got) == 7
