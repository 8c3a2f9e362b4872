"""Matching parcels to imagery collections by place and capture date.

Candidates are the collections whose footprint holds the parcel centroid
(boundary included), found by the covering of the footprints.
Among them the best is the nearest capture window: least gap in days from
the parcel's image date to ``[first, last]``, then least distance to the
window midpoint, then collection name. A gap of at most 30 days is a
``30day`` match, at most 60 a ``60day`` match; anything else is unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.functions import udfs as U
from inventa.operators import spatial as S
from inventa.session import materialize

WINDOWS = ((30, "30day"), (60, "60day"))


def parse_iso_date(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(col, F.lit("yyyy-MM-dd")).cast("date"))


def match_imagery(parcels: DataFrame, collections: DataFrame, windows=WINDOWS) -> DataFrame:
    """One row per parcels row with its best collection, method, signed day
    difference to the midpoint, and the midpoint date.

    ``collections``: ``collection, geometry, first_capture_date,
    last_capture_date`` (rows lacking a date are ignored).
    """
    max_gap = max(w for w, _ in windows)
    p = parcels.select(
        "parcel_id", "region", "longitude", "latitude", parse_iso_date("image_date").alias("d"),
    )
    pts = p.where(F.col("d").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "parcel_id", "region", "d",
        F.col("longitude").alias("x"), F.col("latitude").alias("y"),
        F.col("longitude").alias("xmin"), F.col("latitude").alias("ymin"),
        F.col("longitude").alias("xmax"), F.col("latitude").alias("ymax"),
    )
    coll = collections.where(F.col("first_capture_date").isNotNull() & F.col("last_capture_date").isNotNull()).select(
        F.monotonically_increasing_id().alias("aoi_ordinal"), "collection", "geometry", "xmin", "ymin", "xmax", "ymax",
        F.to_date("first_capture_date").alias("first"), F.to_date("last_capture_date").alias("last"),
    )
    coll = materialize(coll, "collections")
    places = S.aoi_windows(coll)
    dates = coll.select("aoi_ordinal", "collection", "first", "last")
    near = S.near_areas(pts, places).join(F.broadcast(dates) if places.small else dates, "aoi_ordinal")
    d, first, last = F.col("d"), F.col("first"), F.col("last")
    gap = F.when(d < first, F.datediff(first, d)).when(d > last, F.datediff(d, last)).otherwise(F.lit(0))
    # Dates decide first; only points near a boundary then need the exact test.
    near = near.withColumn("gap", gap).where(F.col("gap") <= max_gap)
    pairs = near.where(F.col("outline").isNull() | U.st_covers_point(F.col("outline"), F.col("x"), F.col("y")))
    mid = F.date_add(first, F.floor(F.datediff(last, first) / 2).cast("int"))
    cand = pairs.select("parcel_id", "region", "d", "collection", "gap", mid.alias("midpoint"))
    cand = cand.withColumn("diff", F.datediff("d", "midpoint"))
    best = cand.groupBy("parcel_id", "region").agg(
        F.min_by(
            F.struct("collection", "gap", "diff", "midpoint"),
            F.struct("gap", F.abs("diff"), "collection"),
        ).alias("b")
    )
    method = F.lit("")
    for w, name in reversed(windows):
        method = F.when(F.col("b.gap") <= w, F.lit(name)).otherwise(method)
    out = parcels.select("parcel_id", "region").join(best, ["parcel_id", "region"], "left")
    return out.select(
        "parcel_id", "region",
        F.col("b.collection").alias("collection"),
        F.when(F.col("b").isNull(), F.lit("")).otherwise(method).alias("match_method"),
        F.col("b.diff").cast("long").alias("date_diff_days"),
        F.col("b.midpoint").alias("midpoint"),
    )
