"""Scans of the state-partitioned layers.

Every layer row carries the ``region`` (state file) it came from, so
reading only the routed states is a partition filter, and a bounding-box
read is four range predicates on the stored bounds that Parquet uses to
skip row groups.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.sources.tables import GEOMETRY_LAYERS, STATE_BOXES, box_meets, read_table


def scan_layer_bbox(structures: DataFrame, box_deg: tuple) -> DataFrame:
    """Building rows whose stored bounds meet a box given in degrees; the box
    is converted to the layer's Web Mercator metres first."""
    x0, y0 = G.lonlat_point_to_mercator(box_deg[0], box_deg[1])
    x1, y1 = G.lonlat_point_to_mercator(box_deg[2], box_deg[3])
    return box_meets(structures, x0, y0, x1, y1)


def union_regions(layer: DataFrame, regions=None) -> DataFrame:
    """Rows of the listed state files, stacked as they are (copies stay)."""
    return layer if regions is None else layer.where(F.col("region").isin(list(regions)))


def scan_regions(spark: SparkSession, root: str, regions) -> DataFrame:
    """Row counts per listed state and layer (0 when a layer has none
    there or was not delivered).

    Raises ``ValueError`` when no building rows exist in the listed states:
    without a building source there is nothing to deliver.
    """
    regions = list(regions)
    counts = None
    for name in GEOMETRY_LAYERS:
        try:
            layer = read_table(spark, root, name)
        except AnalysisException as absent:
            if name == "structures" or absent.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        c = (
            layer.where(F.col("region").isin(regions))
            .groupBy("region").agg(F.count(F.lit(1)).alias("n")).withColumn("layer_table", F.lit(name))
        )
        counts = c if counts is None else counts.unionByName(c)
    s = read_table(spark, root, "structures").where(F.col("region").isin(regions)).select("region").limit(1)
    if s.count() == 0:
        raise ValueError(f"no building rows in states {regions}")
    grid = spark.createDataFrame([(r, t) for r in regions for t in GEOMETRY_LAYERS], "region string, layer_table string")
    return grid.join(counts, ["region", "layer_table"], "left").select(
        "region", "layer_table", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


ALL_STATES = tuple(r for r, *_ in STATE_BOXES)


# Grid step (degrees) of the spatial sort key used when consolidating.
SORT_CELL_DEG = 0.01


def spatial_key(cell: float = SORT_CELL_DEG) -> F.Column:
    """Row-major grid cell of the box's lower-left corner: rows that sort
    together lie together, so Parquet row-group bounds stay tight."""
    return F.floor(F.col("ymin") / cell) * F.lit(1_000_000) + F.floor(F.col("xmin") / cell)


def merge_chunks(spark: SparkSession, features: DataFrame, out: str, partitions: int | None = None) -> DataFrame:
    """Write a layer consolidated by state and sorted spatially, then count
    rows before and distinct features after per state and layer.

    A range partitioning on (region, spatial key) gives output files that
    each cover one compact area of one state.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    k = features.withColumn("_sk", spatial_key())
    (k.repartitionByRange(n, "region", "_sk").sortWithinPartitions("region", "_sk").drop("_sk")
     .write.mode("overwrite").partitionBy("region").parquet(out))
    after = spark.read.parquet(out).groupBy("region", "layer").agg(F.count_distinct("feature_id").alias("n_after"))
    before = features.groupBy("region", "layer").agg(F.count(F.lit(1)).alias("n_before"))
    j = before.join(after, ["region", "layer"], "full")
    return j.select(
        "region", "layer",
        F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"),
        F.coalesce("n_after", F.lit(0)).cast("long").alias("n_after"),
    ).withColumn("n_lost", F.col("n_before") - F.col("n_after")).withColumn("ok", F.col("n_lost") == 0)
