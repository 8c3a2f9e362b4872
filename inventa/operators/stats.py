"""Exact medians that never gather a group in one task.

``F.median`` keeps every distinct value of a group in one aggregation
buffer; for a continuous column and a group holding a third of a national
table that buffer is a third of the table. Here equal values of a group are
counted first, so a very common value is one row. These rows are range
partitioned on (group, value). Running sums of the counts, first over the
partitions and then inside those that hold a middle value, give its rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventa.session import materialize


def exact_medians(df: DataFrame, keys, values: dict) -> DataFrame:
    """Per group of ``keys``: the exact median (mean of the two middle values
    for even counts) of each ``values`` column (name -> Column), nulls and NaN
    skipped. Groups with no value get null; only groups present in ``df``
    appear."""
    keys = list(keys)
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("_k"), c.cast("double").alias("_v")) for name, c in values.items()]))
    long = df.select(*keys, pairs.alias("_p")).select(*keys, "_p._k", "_p._v").where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    g = [*keys, "_k"]
    counted = long.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    counted = materialize(counted.repartitionByRange(parts, *g, "_v").withColumn("_pid", F.spark_partition_id()), "median-counts")
    per_part = counted.groupBy(*g, "_pid").agg(F.sum("_c").alias("_in_part"), F.min("_v").alias("_least"))
    w = Window.partitionBy(*g).orderBy("_least")
    per_part = per_part.withColumn("_start", F.sum("_in_part").over(w) - F.col("_in_part")).withColumn(
        "_n", F.sum("_in_part").over(Window.partitionBy(*g)))
    low, high = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)  # ranks of the middle values, from 0
    middle = per_part.where((high >= F.col("_start")) & (low < F.col("_start") + F.col("_in_part"))).select(*g, "_pid", "_start", "_n")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in (*g, "_pid")]
    near = counted.alias("c").join(middle.alias("m"), same).select("c.*", "_start", "_n")
    end = F.col("_start") + F.sum("_c").over(Window.partitionBy(*g, "_pid").orderBy("_v"))
    near = near.withColumn("_end", end)
    holds = lambda rank: (rank >= F.col("_end") - F.col("_c")) & (rank < F.col("_end"))
    mids = near.where(holds(low) | holds(high)).groupBy(*g).agg(F.avg("_v").alias("_med"))
    out = df.select(*keys).distinct()
    wide = mids.groupBy(*keys).agg(*[F.max(F.when(F.col("_k") == name, F.col("_med"))).alias(name) for name in values])
    return out.join(wide, keys, "left") if keys else wide
