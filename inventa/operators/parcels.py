"""Building-to-parcel operators: conform, join, overlap, best-parcel dedup.

The join is an equi-join on ``parcel_id`` (and ``aoi_ordinal`` when both
sides are AOI-filtered), so Spark shuffles both sides on the key and AQE
picks hash or sort-merge. Null ids never match. The dedup is an aggregate
with map-side partial aggregation rather than a window, so a building with
very many candidate rows never gathers them into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.functions import udfs as U
from inventa.session import materialize

# Parcel attributes carried into the inventory, in this order.
PARCEL_FLAGS = (
    "has_pool", "has_trampoline", "has_wooden_deck", "has_enclosure",
    "has_tennis_court", "has_basketball_court", "has_sport_pitch",
)
PARCEL_MEASURES = (
    "pools_total_area", "trampoline_ct", "wooden_deck_area", "enclosure_area",
    "tennis_court_ct", "basketball_court_ct", "sport_pitch_ct",
)
_MEASURE_TYPES = {"trampoline_ct": "long", "tennis_court_ct": "long", "basketball_court_ct": "long", "sport_pitch_ct": "long"}
# Rank overlaps as a share of the footprint rounded to this many places, so
# that two parcels splitting a building equally tie despite float noise.
SHARE_PLACES = 9
# Most buildings with several parcels that are broadcast instead of shuffled.
BROADCAST_BUILDINGS = 2_000_000


def conform_parcels(parcels: DataFrame) -> DataFrame:
    """Reduce parcels to the joined attributes.

    Keeps ``parcel_id``, ``region`` and the flags and measures that exist;
    an absent flag becomes false, an absent pool area 0.0, any other absent
    measure null. Values present are kept as given (null stays null).
    """
    cols = set(parcels.columns)
    out = [F.col("parcel_id"), F.col("region")]
    for c in PARCEL_FLAGS:
        out.append(F.col(c).cast("boolean").alias(c) if c in cols else F.lit(False).alias(c))
    for c in PARCEL_MEASURES:
        t = _MEASURE_TYPES.get(c, "double")
        if c in cols:
            out.append(F.col(c).cast(t).alias(c))
        elif c == "pools_total_area":
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(F.lit(None).cast(t).alias(c))
    extra = [F.col(c) for c in ("geometry", "geom_type", "xmin", "ymin", "xmax", "ymax") if c in cols]
    return parcels.select(*out, *extra)


def join_parcels(structures: DataFrame, parcels: DataFrame, keys=("aoi_ordinal",)) -> DataFrame:
    """Pair building rows with parcel rows of the same ``parcel_id``.

    Both sides in degrees. Repeated rows multiply. Adds ``overlap``: the
    area of footprint ∩ parcel in square degrees (0 when they only touch or
    are apart), ``share`` of the footprint, and ``measures`` with the
    footprint's ``area`` and centroid ``x, y``.
    """
    keys = list(keys)
    s = structures.select(
        *keys, "structure_id", "parcel_id", F.col("region").alias("structure_region"),
        F.col("geometry").alias("footprint"), *[c for c in structures.columns if c.startswith("roof_") or c in ("is_primary", "imagery_collection_name", "capture_date")],
    )
    pcols = [c for c in parcels.columns if c not in set(keys) | {"parcel_id", "region", "geometry", "geom_type", "xmin", "ymin", "xmax", "ymax"}]
    p = parcels.where(F.col("geometry").isNotNull()).select(
        *keys, "parcel_id", F.col("region").alias("parcel_region"), F.col("geometry").alias("parcel_geometry"), *pcols,
    )
    j = s.where(F.col("parcel_id").isNotNull()).join(p, keys + ["parcel_id"])
    j = j.withColumn("measures", U.st_footprint_overlap(F.col("footprint"), F.col("parcel_geometry")))
    return j.withColumn("overlap", F.col("measures.overlap")).withColumn("share", F.try_divide(F.col("overlap"), F.col("measures.area")))


def dedup_best_parcel(pairs: DataFrame, keys=("aoi_ordinal",), carry=()) -> DataFrame:
    """Keep each building once, with the parcel it overlaps most.

    Zero overlap can win; ties go to the lower ``parcel_id``, then the lower
    structure region, then the lower parcel region. ``n_candidates`` counts
    the paired rows. ``carry`` names extra columns taken from the kept row;
    outlines and other wide columns are better fetched by :func:`best_pairs`.
    """
    keys = list(keys)
    rank = F.struct(
        (-F.round(F.coalesce(F.col("share"), F.lit(0.0)), SHARE_PLACES)).alias("s"),
        F.col("parcel_id"),
        F.col("structure_region"),
        F.col("parcel_region"),
    )
    value_cols = ["parcel_id", "structure_region", "parcel_region", "overlap", *carry]
    best = pairs.groupBy(*keys, "structure_id").agg(
        F.min_by(F.struct(*value_cols), rank).alias("b"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    return best.select(*keys, "structure_id", *[F.col("b." + c).alias(c) for c in value_cols], "n_candidates")


def best_pairs(pairs: DataFrame, keys=("aoi_ordinal",)) -> DataFrame:
    """The rows of ``pairs`` that :func:`dedup_best_parcel` keeps, with all their
    columns and ``n_candidates``. Pairs are written once, and their ranks are found from
    a few narrow columns. Only buildings with several pairs need to be looked up then;
    while those are few, outlines aren't shuffled for it."""
    written = materialize(pairs.withColumn("pair", F.monotonically_increasing_id()), "parcel-pairs")
    best = dedup_best_parcel(written, keys, carry=("pair",)).where("n_candidates > 1")
    building = [*keys, "structure_id"]
    contested = materialize(best.select(*(F.col(k).alias("of_" + k) for k in building), F.col("pair").alias("best"), "n_candidates"), "contested-buildings")
    if contested.count() <= BROADCAST_BUILDINGS:
        contested = F.broadcast(contested)
    joined = written.join(contested, [F.col(k).eqNullSafe(F.col("of_" + k)) for k in building], "left")
    return joined.where("best IS NULL OR best = pair").select(
        *(c for c in written.columns if c != "pair"), F.coalesce("n_candidates", F.lit(1)).cast("long").alias("n_candidates"))


def unmatched_structures(structures: DataFrame, parcels: DataFrame, keys=("aoi_ordinal",)) -> DataFrame:
    """Building rows with no parcel of the same id that has geometry.

    Null ``parcel_id`` is always unmatched.
    """
    keys = list(keys)
    have = parcels.where(F.col("geometry").isNotNull()).select(*keys, "parcel_id").distinct()
    return structures.join(have, keys + ["parcel_id"], "left_anti")


def unmatched_counts(structures: DataFrame, parcels: DataFrame, keys=("aoi_ordinal",)) -> DataFrame:
    """Per key: building rows, rows without a parcel with geometry, and their
    percentage. The parcel side is reduced to distinct ids before the join."""
    keys = list(keys)
    have = (parcels.where(F.col("geometry").isNotNull() & F.col("parcel_id").isNotNull())
            .select(*keys, "parcel_id").distinct().withColumn("_has", F.lit(True)))
    j = structures.select(*keys, "parcel_id").join(have, keys + ["parcel_id"], "left")
    g = j.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_has").isNull()).alias("n_unmatched"))
    return g.withColumn("unmatched_pct", F.lit(100.0) * F.col("n_unmatched") / F.col("n_rows"))
