"""Whole-table profiles: frequencies, per-state statistics, prevalence.

Each function is one or two aggregates over a layer. Wide profiles are
computed in a single scan (conditional aggregates, then ``unpivot``) rather
than one scan per attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventa.operators.stats import exact_medians

PARCEL_FLAG_COLUMNS = (
    "has_pool", "has_trampoline", "has_wooden_deck", "has_enclosure", "has_tennis_court",
    "has_basketball_court", "has_sport_pitch", "has_shed", "has_garage", "has_adu",
    "has_solar_panels_ground", "has_driveway", "has_vehicle",
)
GROUND_LAYERS = ("pools", "trampolines", "sports_pitches", "solar_panels_ground", "wooden_decks", "driveways", "vehicles")
MATCH_WINDOWS = ("30day", "60day")


def _nan_to_null(c):
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast
    equi-join on a constant key)."""
    k = "_scalar_key"
    return df.withColumn(k, F.lit(1)).join(F.broadcast(one_row.withColumn(k, F.lit(1))), k).drop(k)


def value_counts(structures: DataFrame, columns=("roof_material_majority", "roof_shape_majority", "is_primary")) -> DataFrame:
    """Per attribute and distinct non-null value, the number of rows."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in columns]))
    return (
        structures.select(pairs.alias("p"))
        .where(F.col("p.value").isNotNull())
        .groupBy("p.attribute", "p.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_values(df: DataFrame, column: str, k: int, name: str | None = None, drop_null: bool = True) -> DataFrame:
    """The ``k`` most frequent values of a column, ties by value; ``rank`` from 1."""
    name = name or column
    src = df.where(F.col(column).isNotNull()) if drop_null else df
    counts = src.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc_nulls_last(name)).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc_nulls_last(name))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), name, "n")


def collection_stats(parcels: DataFrame) -> DataFrame:
    """Per imagery collection (null its own group): parcel count and mean area."""
    return parcels.groupBy(F.col("imagery_collection_name").alias("collection")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("parcel_area").alias("mean_area")
    )


def layer_totals(features: DataFrame) -> DataFrame:
    """Per layer: feature rows and total stated area."""
    return features.groupBy("layer").agg(F.count(F.lit(1)).alias("n"), F.sum("area_sqm").alias("total_area"))


def parcel_profile(parcels: DataFrame) -> DataFrame:
    """Per state: count, exact area / imperviousness / slope statistics, steep
    count and distinct collections. NaN counts as missing."""
    a = _nan_to_null("parcel_area")
    imp = _nan_to_null("impervious_surface_pct")
    sl = _nan_to_null("ground_slope")
    g = parcels.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(a).alias("area_mean"),
        F.min(a).alias("area_min"),
        F.max(a).alias("area_max"),
        F.stddev_samp(a).alias("area_std"),
        F.avg(imp).alias("impervious_mean"),
        F.avg(sl).alias("slope_mean"),
        F.count_if(F.coalesce("parcel_steep_slope", F.lit(False))).alias("n_steep"),
    )
    # Distinct collections: de-duplicate (region, name) first, so no group
    # keeps a set of every name it has seen.
    nc = parcels.where(F.col("imagery_collection_name").isNotNull()).select(
        "region", "imagery_collection_name").distinct().groupBy("region").agg(F.count(F.lit(1)).alias("n_collections"))
    med = exact_medians(parcels, ["region"], {"area_median": a, "impervious_median": imp, "slope_median": sl})
    j = g.join(med, "region", "left").join(nc, "region", "left")
    return j.select(
        "region", "n", "area_mean", "area_median", "area_min", "area_max", "area_std", "impervious_mean",
        "impervious_median", "slope_mean", "slope_median", "n_steep",
        F.coalesce("n_collections", F.lit(0)).cast("long").alias("n_collections"),
    )


def parcel_profile_approx(parcels: DataFrame, accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """The per-state profile with sketch-based medians and distinct counts:
    bounded memory per group however large the state."""
    a = _nan_to_null("parcel_area")
    sl = _nan_to_null("ground_slope")
    return parcels.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce("parcel_steep_slope", F.lit(False))).alias("n_steep"),
        F.percentile_approx(a, 0.5, accuracy).alias("area_median"),
        F.percentile_approx(sl, 0.5, accuracy).alias("slope_median"),
        F.approx_count_distinct("imagery_collection_name", rsd).alias("n_collections"),
    )


def match_quality(parcels: DataFrame) -> DataFrame:
    """Per state: match rate, counts by window and day-difference statistics
    over matched rows. A blank or unknown method is unmatched."""
    m = F.col("imagery_match_method")
    matched = m.isin(*MATCH_WINDOWS)
    d = F.when(matched, F.col("imagery_date_diff_days").cast("double"))
    g = parcels.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(m == "30day").alias("n_30day"),
        F.count_if(m == "60day").alias("n_60day"),
        F.avg(d).alias("diff_mean"),
        F.median(d).alias("diff_median"),
        F.stddev_samp(d).alias("diff_std"),
    )
    return g.select(
        "region", "n", "n_30day", "n_60day",
        (F.col("n") - F.col("n_30day") - F.col("n_60day")).alias("n_unmatched"),
        (F.lit(100.0) * (F.col("n_30day") + F.col("n_60day")) / F.col("n")).alias("match_rate"),
        "diff_mean", "diff_median", "diff_std",
    )


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of a column over its own [min, max]; the maximum
    falls in the last bin, empty bins count 0, a single value fills bin 1."""
    v = F.col(column).cast("double")
    vals = df.where(v.isNotNull()).select(v.alias("v"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = with_scalars(vals, stats)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / w) + 1, F.lit(bins))
    ).cast("long")
    counts = binned.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).withColumn("bin", F.col("bin").cast("long"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
            (F.col("lo") + F.col("bin") * w).alias("upper"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )


def flag_prevalence(parcels: DataFrame, flags=PARCEL_FLAG_COLUMNS) -> DataFrame:
    """Per state and flag: count and percent true, with the flag's unweighted
    national mean of percents and its rank (1 = most prevalent)."""
    present = [f for f in flags if f in parcels.columns]
    g = parcels.groupBy("region").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.coalesce(f, F.lit(False))).alias(f) for f in present]
    )
    long = g.unpivot(["region", "_n"], present, "flag", "n_true").withColumn(
        "pct", F.lit(100.0) * F.col("n_true") / F.col("_n")
    )
    means = long.groupBy("flag").agg(F.avg("pct").alias("national_mean"))
    w = Window.orderBy(F.desc("national_mean"), F.asc("flag"))
    ranks = means.withColumn("rank", F.row_number().over(w).cast("long"))
    return long.join(F.broadcast(ranks), "flag").select(
        "region", "flag", F.col("n_true").cast("long").alias("n_true"), "pct", "national_mean", "rank"
    )


def feature_density(features: DataFrame, parcels: DataFrame) -> DataFrame:
    """Per state and layer: features, features per parcel and per 100 parcels.
    Both sides are aggregated before the join."""
    f = features.groupBy("region", "layer").agg(F.count(F.lit(1)).alias("n_features"))
    p = parcels.groupBy("region").agg(F.count(F.lit(1)).alias("n_parcels"))
    return f.join(p, "region").select(
        "region", "layer", "n_features", "n_parcels",
        (F.col("n_features") / F.col("n_parcels")).alias("per_parcel"),
        (F.lit(100.0) * F.col("n_features") / F.col("n_parcels")).alias("per_100"),
    )


def national_rollup(density: DataFrame, parcels: DataFrame) -> DataFrame:
    """National totals per layer from :func:`feature_density`, plus an ``ALL``
    row whose ``total_with_parcels`` adds the national parcel count."""
    per_layer = density.groupBy("layer").agg(
        F.sum("n_features").alias("n_features"),
        F.avg("per_100").alias("mean_per_100"),
        (F.lit(100.0) * F.sum("n_features") / F.sum("n_parcels")).alias("weighted_per_100"),
        F.min_by("region", F.struct((-F.col("per_100")).alias("p"), F.col("region"))).alias("top_region"),
    ).withColumn("total_with_parcels", F.lit(None).cast("long"))
    n_parcels = parcels.agg(F.count(F.lit(1)).alias("np"))
    total = with_scalars(density.agg(F.sum("n_features").alias("n_features")), n_parcels)
    all_row = total.select(
        F.lit("ALL").alias("layer"),
        "n_features",
        F.lit(None).cast("double").alias("mean_per_100"),
        F.lit(None).cast("double").alias("weighted_per_100"),
        F.lit(None).cast("string").alias("top_region"),
        (F.col("n_features") + F.col("np")).alias("total_with_parcels"),
    )
    return per_layer.unionByName(all_row)


def parcel_feature_summary(features: DataFrame, parcels: DataFrame, layers=GROUND_LAYERS) -> DataFrame:
    """Per distinct parcel id and ground layer: any feature, count and area.

    Features are aggregated per (parcel, layer) before the join; the parcel x
    layer grid is made by exploding a literal layer list, not a cross join.
    """
    agg = features.groupBy("parcel_id", "layer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("feature_area").alias("area")
    )
    grid = parcels.select("parcel_id").distinct().select(
        "parcel_id", F.explode(F.array(*[F.lit(x) for x in layers])).alias("layer")
    )
    return grid.join(agg, ["parcel_id", "layer"], "left").select(
        "parcel_id", "layer",
        (F.coalesce("n", F.lit(0)) > 0).alias("has"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("area", F.lit(0.0)).alias("area"),
    )


def attribute_screens() -> dict:
    """Documented parcel screens: name -> condition (null never passes)."""
    return {
        "pool_and_solar": F.col("has_pool") & F.col("has_solar_panels_ground"),
        "steep": F.col("parcel_steep_slope"),
        "impervious": F.col("impervious_surface_pct") > 80,
        "large": F.col("parcel_area") > 5000,
        "matched": F.col("imagery_match_method").isin(*MATCH_WINDOWS),
    }


def filter_attributes(parcels: DataFrame, screens=None) -> DataFrame:
    """Parcel rows passing each screen, one row per (screen, parcel row).

    All screens are evaluated in one scan: each row yields the array of the
    screens it passes, which is exploded.
    """
    conds = attribute_screens()
    names = list(screens) if screens is not None else list(conds)
    passing = F.filter(
        F.array(*[F.when(F.coalesce(conds[n], F.lit(False)), F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    return parcels.select(F.explode(passing).alias("screen"), "parcel_id", "region")
