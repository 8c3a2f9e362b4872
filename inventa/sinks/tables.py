"""Keyed "latest wins" tables on plain Parquet folders.

An upsert writes the batch's own winners, one row per key, into a folder
named after the batch (``batch=<id>``), replacing that folder if the batch
is replayed. Reading reduces every batch folder to one row per key with the
same rule. The rule (greatest ``order`` wins; ``min_cols`` keep their
least value) is associative and commutative, so the table does not depend
on the order batches arrive in, a replayed batch changes nothing, and no
step rewrites the whole table. Both steps are aggregates with map-side
partial aggregation: a key present in every batch never gathers its rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reduce(rows: DataFrame, key: str, order, min_cols: dict) -> DataFrame:
    order = list(order)
    keep = [c for c in rows.columns if c != key and c not in min_cols.values() and c != "batch"]
    agg = rows.groupBy(key).agg(
        F.max_by(F.struct(*keep), F.struct(*order)).alias("_w"),
        *[F.min(src).alias(dst) for dst, src in min_cols.items()],
    )
    return agg.select(key, *[F.col("_w." + c).alias(c) for c in keep], *min_cols.keys())


def upsert_latest(spark: SparkSession, rows: DataFrame, path: str, key: str, order, batch_id,
                  min_cols: dict | None = None) -> None:
    """Write the batch's winners per ``key`` to ``path/batch=<batch_id>``."""
    min_cols = dict(min_cols or {})
    _reduce(rows, key, order, min_cols).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_latest(spark: SparkSession, path: str, key: str, order, min_cols: dict | None = None) -> DataFrame:
    """The table: one row per key over all batch folders."""
    min_cols = dict(min_cols or {})
    rows = spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/batch=*").drop("batch")
    return _reduce(rows, key, order, {k: k for k in min_cols})
