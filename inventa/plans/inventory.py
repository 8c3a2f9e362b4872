"""Building inventory for many AOIs in one lazy plan.

Stages: AOI list -> box pushdown to the scans -> exact AOI filter of
buildings, parcels and roof features -> parcel join with overlap ->
best-parcel dedup -> (optional) squaring-up -> roof-feature flags -> the
75-column delivery projection. Every stage is keyed by ``aoi_ordinal`` so a
building in two AOIs appears once under each.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.functions import geosql as GS
from inventa.functions import recode as R
from inventa.operators import parcels as P
from inventa.operators import spatial as S
from inventa.sources import aois as A
from inventa.session import materialize
from inventa.sources.tables import read_table

STRUCTURE_COLS = (
    "structure_id", "parcel_id", "is_primary", "roof_shape_majority", "roof_material_majority",
    "roof_condition_general", "roof_tree_overlap_pct", "imagery_collection_name", "capture_date", "region",
    "geom_type", "geometry", "xmin", "ymin", "xmax", "ymax",
)
PARCEL_COLS = ("parcel_id", "region", "geom_type", "geometry", "xmin", "ymin", "xmax", "ymax")
ROOF_COLS = ("feature_id", "layer", "region", "geom_type", "geometry", "xmin", "ymin", "xmax", "ymax")
# Roof layers flagged in the delivery: output prefix -> stored layer name.
FLAG_LAYERS = {"solar": "solar_panels", "heater": "pool_heaters"}


@dataclass(frozen=True)
class DeliveryProfile:
    """Constants written into every delivered row and manifest. What the supplier
    of the imagery has to say (its layer and camera) is null unless given."""

    metadata_version: str = "3.90.1"
    base_layer: str | None = None
    ortho: str = "ortho"
    camera: str | None = None
    schema_version: str = "1.0"


@dataclass
class AoiLayers:
    """The AOI list and the three layers filtered to it, all in degrees."""

    aois: DataFrame
    structures: DataFrame
    parcels: DataFrame
    roof_features: DataFrame | None = None
    extras: dict = field(default_factory=dict)


_AOI_LISTS: dict = {}


def load_aois(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    """The numbered AOI list, cached: it is tiny and reused by every stage and
    job of a session while the files behind it stay the same (``refresh`` reads
    them again in any case)."""
    catalog, kml = read_table(spark, root, "catalog_files"), read_table(spark, root, "kml_files")
    key, files = (spark.sparkContext.applicationId, root), sorted(catalog.inputFiles() + kml.inputFiles())
    known = _AOI_LISTS.get(key)
    if refresh or known is None or known[0] != files:
        if known:
            known[1].unpersist()
        _AOI_LISTS[key] = files, A.list_aois(catalog, kml, check_nonempty=False).cache()
    return _AOI_LISTS[key][1]


def _optional_layer(spark: SparkSession, root: str, name: str, columns) -> DataFrame:
    """A layer that may not have been delivered; it is empty then, with
    ``columns`` typed as those of the buildings or else as text."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as absent:
        if absent.getCondition() != "PATH_NOT_FOUND":
            raise
    like = read_table(spark, root, "structures").where("false")
    return like.select(*(F.col(c) if c in like.columns else F.lit(None).cast("string").alias(c) for c in columns))


def aoi_layers(spark: SparkSession, root: str, aois: DataFrame | None = None, with_roof: bool = True,
               with_parcels: bool = True, with_structures: bool = True, windows: S.AoiWindows | None = None) -> AoiLayers:
    """The AOI list and the layers filtered to it (whole rows, one per AOI met).
    Parcels and roof features are empty if they weren't delivered.

    The AOI boxes (one per AOI: a small list) are pushed to each scan as
    range predicates on the stored bounds before the exact test.
    """
    aois = aois if aois is not None else load_aois(spark, root)
    boxes = S.aoi_box_list(aois)
    if not boxes:
        raise ValueError("no area of interest found in the catalogue or the KML files")
    windows = windows or S.aoi_windows(aois, boxes)
    s_in = None
    if with_structures:
        st = S.prefilter_aoi_boxes(read_table(spark, root, "structures").select(*STRUCTURE_COLS), boxes, metres=True)
        s_in = S.filter_by_aoi(st, aois, metres=True, windows=windows)
    p_in = None
    if with_parcels:
        pa = _optional_layer(spark, root, "parcels", PARCEL_COLS).where(F.col("geometry").isNotNull())
        pa = S.prefilter_aoi_boxes(P.conform_parcels(pa), boxes, metres=False)
        p_in = S.filter_by_aoi(pa, aois, windows=windows)
    r_in = None
    if with_roof:
        rf = _optional_layer(spark, root, "roof_features", ROOF_COLS).select(*ROOF_COLS)
        r_in = S.filter_by_aoi(S.prefilter_aoi_boxes(rf, boxes, metres=True), aois, metres=True, windows=windows)
    return AoiLayers(aois, s_in, p_in, r_in, {"boxes": boxes})


def rows_near(spark: SparkSession, root: str, aois: DataFrame, windows: S.AoiWindows) -> dict[int, int]:
    """For every AOI, the building rows in the grid cells that it meets, counted from their bounds alone."""
    boxes = S.aoi_box_list(aois)
    bounds = S.structures_in_degrees(S.near_bounds(read_table(spark, root, "structures"), boxes, metres=True))
    near = S.near_areas(bounds, windows).groupBy("aoi_ordinal").count()
    return {r.aoi_ordinal: 0 for r in aois.select("aoi_ordinal").collect()} | {r.aoi_ordinal: r["count"] for r in near.collect()}


def buildings_of(s_in: DataFrame) -> DataFrame:
    """Distinct (AOI, building) with one footprint; copies share geometry."""
    return s_in.groupBy("aoi_ordinal", "structure_id").agg(
        F.first("geometry").alias("geometry"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
    )


def flag_roof_features(s_in: DataFrame, r_in: DataFrame) -> DataFrame:
    """Per AOI building: any solar panel / pool heater meeting its footprint."""
    return S.flag_features(materialize(buildings_of(s_in), "aoi-buildings"), r_in, FLAG_LAYERS)


def inventory_core(layers: AoiLayers) -> DataFrame:
    """Each building once per AOI with best parcel, overlap and roof flags
    against the raw footprint. Buildings without a parcel are dropped
    before flagging, so the flags are computed for kept buildings only."""
    rows = inventory_rows(layers, regularize=False)
    return rows.select(
        "aoi_ordinal", "structure_id", "parcel_id", F.col("structure_region").alias("region"), "overlap",
        F.coalesce("has_solar", F.lit(False)).alias("has_solar"),
        F.coalesce("has_heater", F.lit(False)).alias("has_heater"),
    )


# --- the 75-column delivery ---------------------------------------------------

_S, _D, _L = "string", "double", "long"
# Delivered columns in order with their types.
INVENTORY_COLUMNS = [
    ("BUILDINGS_IDS", _S), ("PEID", _S), ("PARCELWKT", _S), ("B.CAPTURE_PROJECT", _S), ("METADATAVERSION", _S),
    ("B.LAYERNAME", _S), ("B.IMAGEID", _S), ("B.CHILD_AOI", _S), ("B.ORTHOVSNADIR", _S), ("B.CAMERATECHNOLOGY", _S),
    ("B.IMGDATE", _S), ("B.IMGGSD", _D), ("POOLAREA", _D), ("TRAMPOLINE", _S), ("TRAMPSCR", _D), ("DECK", _S),
    ("DECKSCR", _D), ("POOL", _S), ("POOLSCR", _D), ("ENCLOSURE", _S), ("ENCLOSUSCR", _D), ("DIVINGBOAR", _S),
    ("DIVINGSCR", _D), ("WATERSLIDE", _S), ("WATSLIDSCR", _D), ("PLAYGROUND", _S), ("PLAYGSCR", _D),
    ("SPORTCOURT", _S), ("SPORTSCR", _D), ("PRIMARYSTR", _S), ("ROOFTOPGEO", _S), ("GROUNDELEV", _D),
    ("DETECTSCR", _D), ("ROOFSHAPE", _S), ("ROOFSHASCR", _S), ("ROOFMATERI", _S), ("ROOFMATSCR", _D),
    ("ROOFCONDIT", _D), ("ROOFSOLAR", _S), ("ROOFTREE", _D), ("DST5", _D), ("DSB5", _D), ("DST30", _D),
    ("DSB30", _D), ("DST100", _D), ("DSB100", _D), ("DST200", _D), ("DSB200", _D), ("CATASTROPHESCORE", _L),
    ("ROOFCONDIT_MISSINGMATERIALPERCEN", _D), ("ROOFCONDIT_TARPPERCEN", _D), ("ROOFCONDIT_DEBRISPERCENT", _D),
    ("ROOFCONDIT_DISCOLORDETECT", _S), ("ROOFCONDIT_DISCOLORPERCEN", _D), ("ROOFCONDIT_DISCOLORSCORE", _D),
    ("DAMAGE_LEVEL", _S), ("HISTOSCORE", _D), ("CAPTURE_PROJECT", _S), ("LAYERNAME", _S), ("IMAGEID", _S),
    ("CHILD_AOI", _S), ("ORTHOVSNADIR", _S), ("CAMERATECHNOLOGY", _S), ("IMGDATE", _S), ("IMGGSD", _D),
    ("DSKWT5", _S), ("DSKWT30", _S), ("DSKWT100", _S), ("DSKWT200", _S), ("task_structures_info", _D),
    ("structures_count", _D), ("property_id", _D), ("ROOFCONDIT_STRUCTURALDAMAGEPERCEN", _D),
    ("ROOFWATERHEATER", _S),
]


def to_inventory(rows: DataFrame, meta: DataFrame, profile: DeliveryProfile = DeliveryProfile(),
                 legacy: bool = False) -> DataFrame:
    """Project joined building rows to the 75 delivery columns plus ``geometry``
    (and ``aoi_ordinal`` as the partition key).

    ``rows`` has one row per AOI building with the footprint ``geometry`` in
    degrees, the roof attributes, ``has_solar`` / ``has_heater`` and, unless
    ``legacy``, the parcel attributes and ``parcel_geometry``. ``meta`` is
    :func:`inventa.sources.aois.aoi_metadata` (one row per AOI; broadcast).
    The projection is one SQL select, every column cast to its documented
    type, NULL placeholders included.
    """
    j = rows.join(F.broadcast(meta), "aoi_ordinal")
    q = R._sql_str
    if legacy:
        parcel_wkt = GS.polygon_wkt("`geometry`")
        pool_area = "0.0D"
        tramp = deck = pool = encl = sport = "'FALSE'"
    else:
        parcel_wkt = GS.polygon_wkt("`parcel_geometry`")
        pool_area = "pools_total_area"
        tramp = R.true_false_sql("has_trampoline")
        deck = R.true_false_sql("has_wooden_deck")
        pool = R.true_false_sql("has_pool")
        encl = R.true_false_sql("has_enclosure")
        sport = f"(CASE WHEN {R.sport_court_sql()} THEN 'TRUE' ELSE 'FALSE' END)"
    v = {
        "BUILDINGS_IDS": "structure_id", "PEID": "structure_id", "PARCELWKT": parcel_wkt,
        "B.CAPTURE_PROJECT": "imagery_collection_name", "METADATAVERSION": q(profile.metadata_version),
        "B.LAYERNAME": q(profile.base_layer), "B.CHILD_AOI": "imagery_collection_name",
        "B.ORTHOVSNADIR": q(profile.ortho), "B.CAMERATECHNOLOGY": q(profile.camera), "B.IMGGSD": "avg_gsd",
        "POOLAREA": pool_area, "TRAMPOLINE": tramp, "DECK": deck, "POOL": pool, "ENCLOSURE": encl,
        "SPORTCOURT": sport, "PRIMARYSTR": R.true_false_sql("is_primary"), "ROOFTOPGEO": GS.polygon_wkt("`geometry`"),
        "DETECTSCR": "1.0D", "ROOFSHAPE": R.roof_shape_sql("roof_shape_majority"),
        "ROOFMATERI": R.roof_material_sql("roof_material_majority"), "ROOFMATSCR": "1.0D",
        "ROOFCONDIT": R.roof_condition_sql("roof_condition_general"),
        "ROOFSOLAR": "(CASE WHEN coalesce(has_solar, false) THEN 'SOLAR PANEL' ELSE 'NO SOLAR PANEL' END)",
        "ROOFTREE": R.round_tree_overlap_sql("roof_tree_overlap_pct"), "CATASTROPHESCORE": "0",
        "ROOFCONDIT_MISSINGMATERIALPERCEN": "0.0D", "ROOFCONDIT_TARPPERCEN": "0.0D",
        "ROOFCONDIT_DEBRISPERCENT": "0.0D", "ROOFCONDIT_DISCOLORDETECT": "'FALSE'",
        "ROOFCONDIT_DISCOLORPERCEN": "0.0D", "ROOFCONDIT_DISCOLORSCORE": "0.0D", "HISTOSCORE": "0.0D",
        "CAPTURE_PROJECT": "collection", "LAYERNAME": "layer", "CHILD_AOI": "event_id",
        "ORTHOVSNADIR": q(profile.ortho), "CAMERATECHNOLOGY": q(profile.camera), "IMGGSD": "avg_gsd",
        "ROOFCONDIT_STRUCTURALDAMAGEPERCEN": "0.0D",
        "ROOFWATERHEATER": "(CASE WHEN coalesce(has_heater, false) THEN 'WATER HEATER' ELSE 'NO WATER HEATER' END)",
    }
    types = {_S: "STRING", _D: "DOUBLE", _L: "BIGINT"}
    exprs = [f"CAST({v.get(name, 'NULL')} AS {types[t]}) AS `{name}`" for name, t in INVENTORY_COLUMNS]
    return j.selectExpr("aoi_ordinal", *exprs, "geometry")


def inventory_rows(layers: AoiLayers, dedup: bool = True, regularize: bool = False, reg_params=None,
                   flags: bool = True) -> DataFrame:
    """Joined, deduplicated building rows ready for :func:`to_inventory`.

    Dedup uses the raw footprint; the roof flags use the final (possibly
    squared-up) footprint, in that order.
    """
    pairs = P.join_parcels(layers.structures, layers.parcels)
    attrs = ["is_primary", "roof_shape_majority", "roof_material_majority", "roof_condition_general",
             "roof_tree_overlap_pct", "imagery_collection_name", "footprint", "parcel_geometry",
             *P.PARCEL_FLAGS, *P.PARCEL_MEASURES]
    kept = P.best_pairs(pairs) if dedup else pairs.withColumn("n_candidates", F.lit(1).cast("long"))
    kept = kept.select("aoi_ordinal", "structure_id", "parcel_id", "structure_region", "parcel_region", "overlap", *attrs, "measures", "n_candidates")
    kept = kept.withColumnRenamed("footprint", "geometry")
    if regularize:
        from inventa.operators import regularize as REG

        kept = REG.regularize_in_aois(kept if dedup else materialize(kept, "inventory-pairs"), reg_params, measures="measures")
    kept = kept.drop("measures").withColumn("geom_type", F.when(F.size("geometry") > 1, "MultiPolygon").otherwise("Polygon"))
    if not flags:
        return kept
    kept = materialize(kept.withColumns(G.bounds("geometry")), "inventory-kept")
    return S.with_hits(kept, S.feature_hits(kept, layers.roof_features, FLAG_LAYERS), FLAG_LAYERS)


def legacy_rows(layers: AoiLayers) -> DataFrame:
    """Buildings without parcels: one row per AOI building, roof attributes
    from its first row by state and parcel, flags against the raw footprint."""
    s = layers.structures
    taken = ("geometry", "is_primary", "roof_shape_majority", "roof_material_majority",
             "roof_condition_general", "roof_tree_overlap_pct", "imagery_collection_name")
    b = s.groupBy("aoi_ordinal", "structure_id").agg(
        F.min_by(F.struct(*taken), F.struct("region", "parcel_id", F.xxhash64(*taken))).alias("first_row"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
    ).select("aoi_ordinal", "structure_id", "first_row.*", "xmin", "ymin", "xmax", "ymax")
    b = materialize(b, "legacy-buildings")
    flags = S.flag_features(b, layers.roof_features, FLAG_LAYERS)
    return b.join(flags, ["aoi_ordinal", "structure_id"], "left")


def extract_inventory(spark: SparkSession, root: str, dedup: bool = True, regularize: bool = True,
                      profile: DeliveryProfile = DeliveryProfile(), layers: AoiLayers | None = None,
                      metadata: str = "fixed", by_aoi: bool = False) -> DataFrame:
    """The 75-column inventory of every AOI, keyed by ``aoi_ordinal``.
    ``metadata`` chooses where event fields and GSD come from (see
    :func:`inventa.sources.aois.aoi_metadata`). ``by_aoi`` brings the rows of an AOI
    together, for writing, while they are still narrow."""
    lay = layers or aoi_layers(spark, root)
    rows = inventory_rows(lay, dedup=dedup, regularize=regularize)
    if by_aoi:
        rows = rows.hint("rebalance", "aoi_ordinal")
    return to_inventory(rows, A.aoi_metadata(lay.aois, metadata=metadata), profile)


# --- per-AOI reports --------------------------------------------------------------


def _pair_multiplicity(s_in: DataFrame, p_in: DataFrame) -> DataFrame:
    """Building rows of each AOI with ``m``: the number of AOI parcel rows
    (with geometry) of the same non-null parcel_id; 0 when none. The parcel
    side is aggregated before the join, so no pairs are materialised."""
    pk = (p_in.where(F.col("geometry").isNotNull() & F.col("parcel_id").isNotNull())
          .groupBy("aoi_ordinal", "parcel_id").agg(F.count(F.lit(1)).alias("m")))
    s = s_in.select("aoi_ordinal", "structure_id", "parcel_id")
    return s.join(pk, ["aoi_ordinal", "parcel_id"], "left").withColumn("m", F.coalesce("m", F.lit(0)).cast("long"))


def building_funnel(layers: AoiLayers) -> DataFrame:
    """Per AOI with buildings: rows in it, rows without a parcel, building /
    parcel pairs, buildings kept after dedup and rows removed as duplicates.

    Every building with at least one pair is kept exactly once, so the counts
    need no overlap areas: one join to per-parcel counts and two aggregates.
    """
    rows = _pair_multiplicity(layers.structures, layers.parcels)
    per_b = rows.groupBy("aoi_ordinal", "structure_id").agg(
        F.count(F.lit(1)).alias("r"), F.count_if(F.col("m") == 0).alias("u"), F.sum("m").alias("p"))
    g = per_b.groupBy("aoi_ordinal").agg(
        F.sum("r").alias("n_in"), F.sum("u").alias("n_unmatched"), F.sum("p").alias("n_pairs"),
        F.count_if(F.col("p") > 0).alias("n_kept"))
    return g.select(
        "aoi_ordinal", F.col("n_in").cast("long").alias("n_in"), F.col("n_unmatched").cast("long").alias("n_unmatched"),
        F.col("n_pairs").cast("long").alias("n_pairs"), F.col("n_kept").cast("long").alias("n_kept"),
        (F.col("n_pairs") - F.col("n_kept")).cast("long").alias("n_duplicates"),
        F.when(F.col("n_pairs") > 0, F.lit(100.0) * (F.col("n_pairs") - F.col("n_kept")) / F.col("n_pairs"))
        .alias("duplicate_pct"),
    )


def extraction_funnel(layers: AoiLayers, routes: DataFrame, structures: DataFrame) -> DataFrame:
    """The building funnel with the rows loaded from each AOI's routed states
    first, and percentages: unmatched over rows in the AOI, duplicates over
    pairs, written over rows in the AOI."""
    loaded = structures.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    per_aoi = routes.join(F.broadcast(loaded), "region").groupBy("aoi_ordinal").agg(F.sum("n").alias("n_loaded"))
    f = building_funnel(layers)
    all_aois = layers.aois.select("aoi_ordinal", "name")
    j = all_aois.join(per_aoi, "aoi_ordinal", "left").join(f, "aoi_ordinal", "left")
    z = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_loaded", "n_in", "n_unmatched", "n_pairs", "n_kept",
                                                           "n_duplicates")}
    j = j.withColumns(z)
    return j.select(
        "aoi_ordinal", "name", "n_loaded", "n_in", "n_unmatched", "n_pairs", "n_duplicates",
        F.col("n_kept").alias("n_written"),
        F.when(F.col("n_in") > 0, F.lit(100.0) * F.col("n_unmatched") / F.col("n_in")).alias("unmatched_pct"),
        F.when(F.col("n_pairs") > 0, F.lit(100.0) * F.col("n_duplicates") / F.col("n_pairs")).alias("duplicate_pct"),
        F.when(F.col("n_in") > 0, F.lit(100.0) * F.col("n_kept") / F.col("n_in")).alias("written_pct"),
    )


def event_exposure(layers: AoiLayers) -> DataFrame:
    """Per catalogue AOI: deduplicated buildings, primary ones, ones with
    solar panels, and parcels with pools (count and pool area)."""
    s_in, p_in = materialize(layers.structures, "aoi-structures"), layers.parcels
    best = P.dedup_best_parcel(P.join_parcels(s_in, p_in))
    prim = s_in.groupBy("aoi_ordinal", "structure_id", "parcel_id", F.col("region").alias("structure_region")).agg(
        F.bool_or(F.coalesce("is_primary", F.lit(False))).alias("_primary"))
    flags = flag_roof_features(s_in, layers.roof_features).select("aoi_ordinal", "structure_id", "has_solar")
    b = best.join(prim, ["aoi_ordinal", "structure_id", "parcel_id", "structure_region"], "left").join(
        flags, ["aoi_ordinal", "structure_id"], "left")
    bcount = b.groupBy("aoi_ordinal").agg(
        F.count(F.lit(1)).alias("n_buildings"),
        F.count_if(F.coalesce("_primary", F.lit(False))).alias("n_primary"),
        F.count_if(F.coalesce("has_solar", F.lit(False))).alias("n_solar"))
    pools = p_in.where(F.coalesce("has_pool", F.lit(False))).groupBy("aoi_ordinal", "parcel_id").agg(
        F.min_by("pools_total_area", F.when(F.col("pools_total_area").isNotNull(), F.col("region"))).alias("a"))
    pcount = pools.groupBy("aoi_ordinal").agg(F.count(F.lit(1)).alias("n_pool_parcels"), F.sum("a").alias("pool_area"))
    cat = layers.aois.where(F.col("source_type") == "API").select("aoi_ordinal", F.col("collection_id").alias("event_id"))
    out = cat.join(bcount, "aoi_ordinal", "left").join(pcount, "aoi_ordinal", "left")
    return out.select(
        "aoi_ordinal", "event_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_buildings", "n_primary", "n_solar",
                                                               "n_pool_parcels")],
        F.coalesce("pool_area", F.lit(0.0)).alias("pool_area"),
    )


def roof_mix(layers: AoiLayers) -> DataFrame:
    """Per AOI, deduplicated buildings by recoded roof material and shape."""
    best = P.dedup_best_parcel(P.join_parcels(layers.structures, layers.parcels),
                               carry=("roof_material_majority", "roof_shape_majority"))
    g = best.groupBy(
        "aoi_ordinal",
        R.roof_material("roof_material_majority").alias("roof_material"),
        R.roof_shape("roof_shape_majority").alias("roof_shape"),
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("aoi_ordinal"))  # over the few groups of an AOI
    return g.select("aoi_ordinal", "roof_material", "roof_shape", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def to_annotation(s_in: DataFrame, aois: DataFrame) -> DataFrame:
    """Reviewer annotation layer: one row per AOI building, damage flags false,
    placeholders null, the footprint promoted to MultiPolygon."""
    b = buildings_of(s_in)
    meta = F.broadcast(aois.select("aoi_ordinal", "name", "collection_id"))
    j = b.join(meta, "aoi_ordinal")
    ns = F.lit(None).cast("string")
    return j.select(
        "aoi_ordinal",
        F.col("structure_id").alias("PEID"),
        F.lit(A.DELIVERY_LAYER).alias("LAYERNAME"),
        F.coalesce("collection_id", "name").alias("CAPTURE_PROJECT"),
        F.col("name").alias("CHILD_AOI"),
        F.lit(False).alias("ROOFSOLARPANELDAMAGE"),
        F.lit(False).alias("ROOFWATERHEATERDAMAGE"),
        ns.alias("ROOFTOPGEO"), ns.alias("PARCELWKT"), ns.alias("ROOFSOLAR"), ns.alias("ROOFWATERHEATER"),
        F.lit(None).cast("double").alias("TARPONROOF"),
        F.lit("MultiPolygon").alias("geom_type"),
        "geometry",
    )
