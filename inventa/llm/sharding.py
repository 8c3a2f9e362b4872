"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts stand in the order of their hash, and each shard takes a
run of them. The largest shard is made as small as it can be: a binary search
finds the least capacity with which filling one shard after another needs no more
shards than there are. The order is cut there, as evenly as that capacity allows.
A group larger than a fair share of what is left gets a shard of its own first.

The search runs on the sums of 65,536 runs of the hash range, whatever the size of
the table; single groups are seen only if larger than a shard. Nulls count as
empty text. Repeated rows and ids are placed like any others.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventa.session import materialize

#: Bytes of a record besides its text.
RECORD_BYTES = 16
RUN_BITS = 16
#: Rows that are numbered in one task.
NUMBERED_ROWS = 250_000


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ``sizes``, in their order, into at most ``shards`` runs whose
    largest sum is least: the indexes at which runs after the first begin."""
    ends = [0, *accumulate(sizes)]

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == len(sizes)

    low, high = max(max(sizes, default=0), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    need = [0] * (len(sizes) + 1)  # shards that the sizes from here on take
    for i in reversed(range(len(sizes))):
        need[i] = 1 + need[reach(i, low)]
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        even = ends[at] + (ends[-1] - ends[at]) / left
        end, most = bisect_right(ends, even) - 1, reach(at, low)
        if end < most and ends[end + 1] - even < even - ends[end]:
            end += 1
        while end < most and need[end] > left - 1:
            end += 1
        cuts.append(at := max(end, at))
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``size`` in bytes, ``text_crc32``,
    ``shard`` from 0 and ``slot``, the row's place in its shard, without gaps from 0."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("place")), "sizes")
    groups = rows.groupBy("place").agg(F.sum("size").alias("size"))

    total = rows.agg(F.sum("size")).first()[0] or 0
    alone: dict[int, int] = {}
    while len(alone) < shards - 1:  # fewer groups than shards can exceed a fair share
        share = (total - sum(alone.values())) / (shards - len(alone))
        large = {r.place: r.size for r in groups.where(F.col("size") > share).collect() if r.place not in alone}
        if not large:
            break
        alone |= large

    run = F.shiftright("place", 64 - RUN_BITS) + (1 << RUN_BITS - 1)
    others = rows.where(~F.col("place").isin(list(alone))) if alone else rows
    runs = sorted(others.groupBy(run.alias("run")).agg(F.sum("size").alias("size")).collect())
    cuts = cut_evenly([r["size"] for r in runs], shards - len(alone))
    starts = [runs[c].run if c < len(runs) else 1 << RUN_BITS for c in cuts]
    shard = F.lit(len(alone)) + sum(((run >= s).cast("int") for s in starts), F.lit(0))
    for i, place in enumerate(alone):
        shard = F.when(F.col("place") == place, i).otherwise(shard)
    return _numbered(rows.withColumn("shard", shard.cast("int"))).select("id", "size", "text_crc32", "shard", "slot")


def _numbered(rows: DataFrame) -> DataFrame:
    """A ``slot`` for every row of a shard. Shards are numbered in parts, each from
    the count of the parts before it."""
    most = rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    parts = -(-most // NUMBERED_ROWS) or 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "place"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("shard", "part").orderBy("id", "place")
    return rows.withColumn("at", F.row_number().over(own)).join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("at") - 1)
