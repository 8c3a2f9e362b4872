"""Exact medians of groups with very common values."""

import random
import statistics

from pyspark.sql import functions as F

from inventa.operators import stats


def test_common_values_take_one_row(spark, monkeypatch):
    rnd = random.Random(3)
    groups = {"flat": [0.0] * 3000 + [1.0, 2.0], "half": [0.0] * 50 + [3.0] * 50, "mixed": [rnd.random() for _ in range(501)], "one": [7.0], "none": [None, float("nan")]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    kept = []
    monkeypatch.setattr(stats, "materialize", lambda df, name, cut=stats.materialize: kept.append(cut(df, name)) or kept[-1])
    got = stats.exact_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], {"median": F.col("v")})
    assert {r.g: r.median for r in got.collect()} == {g: None if g == "none" else statistics.median(v) for g, v in groups.items()}
    assert kept[0].count() == 3 + 2 + 501 + 1
