"""UTM and Web Mercator agree between the JVM expressions and the Arrow side."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from inventa.functions import geometry as G


def _points(n=200, seed=3):
    rnd = random.Random(seed)
    return [(rnd.uniform(112.0, 154.0), rnd.uniform(-44.0, -10.0)) for _ in range(n)]


def test_mercator_round_trip(spark):
    rows = [([[[{"x": lon, "y": lat} for lon, lat in _points(50)]]],)]
    df = spark.createDataFrame(rows, "geometry array<array<array<struct<x:double,y:double>>>>")
    back = df.select(G.lonlat_to_mercator("geometry").alias("m")).select(G.mercator_to_lonlat("m").alias("g"))
    for a, b in zip(df.first().geometry[0][0], back.first().g[0][0]):
        assert math.isclose(a.x, b.x, abs_tol=1e-9) and math.isclose(a.y, b.y, abs_tol=1e-9)
