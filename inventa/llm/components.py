"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that an edge names, as ``node`` and ``root``
    (the component's smallest node); ``edges`` has columns ``a`` and ``b``.

    Each step links the larger neighbours of every node, then its smaller ones,
    to the smallest of them, until all nodes hang on their root. Each step is
    written to the shared folder. Self-links are ignored, repeats do no harm.
    """
    stars = _written(edges.where("a <> b").selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct())
    state = _state(stars)
    while True:
        both = stars.union(stars.select(F.col("root"), F.col("node"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").selectExpr("v AS node", "m AS root").distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("m"))
        smaller = larger.join(smallest, "node").selectExpr("explode(array(node, root)) AS node", "m AS root")
        stars = _written(smaller.where("node <> root").distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())


def _written(stars: DataFrame) -> DataFrame:
    return materialize(stars, "components")


def _state(stars: DataFrame) -> tuple:
    """Row count and checksum: both steps leave a finished graph as it is."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
