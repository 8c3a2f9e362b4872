"""Jobs over a folder of input tables.

Each ``run_*`` function takes a session and the folder holding the input
Parquet tables and returns the result DataFrame lazily (nothing is
collected unless the job's purpose is to write files, in which case it
writes them and returns what it wrote). These are the entry points a
scheduler or notebook calls; the operators they compose live in
:mod:`inventa.operators`, :mod:`inventa.sources`, :mod:`inventa.sinks` and
:mod:`inventa.plans.inventory`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.functions import recode as R
from inventa.operators import imagery as IM
from inventa.operators import parcels as P
from inventa.operators import profile as PR
from inventa.operators import quality as Q
from inventa.operators import regularize as REG
from inventa.operators import routing as RT
from inventa.operators import spatial as S
from inventa.plans import inventory as INV
from inventa.sources import aois as A
from inventa.sources import batches as B
from inventa.sources import catalog as C
from inventa.sources import kml as KML
from inventa.sources import layers as L
from inventa.sources.tables import read_table

# Search polygon used when none is given: the whole Australian region, as in
# the catalogue search of the imagery provider (longitudes are planar).
DEFAULT_SEARCH_WKT = (
    "POLYGON ((103.886629 -49.037847, 183.691316 -49.037847, 183.691316 -5.440991, "
    "103.886629 -5.440991, 103.886629 -49.037847))"
)
# Radius used by the proximity jobs when none is given (degrees).
DEFAULT_RADIUS_DEG = 0.01
# Box used by the box scan when none is given (lon min, lat min, lon max, lat max).
DEFAULT_SCAN_BOX = (150.5, -34.5, 151.5, -33.5)


def _t(spark, root, name):
    return read_table(spark, root, name)


def _now_or_catalogue(spark: SparkSession, root: str, now):
    """The delivery clock: the given time, else the newest catalogue fetch,
    so that reruns over the same inputs give the same names and stamps."""
    if now is not None:
        return now
    r = _t(spark, root, "catalog_files").agg(F.max("fetched_at").alias("m")).first()
    return r.m if r is not None and r.m is not None else _dt.datetime(1970, 1, 1)


# --- AOI list and catalogue ------------------------------------------------------


def run_list_aois(spark: SparkSession, root: str) -> DataFrame:
    """The numbered AOI list from the newest catalogue and the KML files."""
    aois = A.list_aois(_t(spark, root, "catalog_files"), _t(spark, root, "kml_files"))
    return aois.select("aoi_ordinal", "name", "source_type", "source_path", "collection_id", "layer", "geometry_wkt")


def run_read_kml_aois(spark: SparkSession, root: str) -> DataFrame:
    """Polygon placemarks of every readable KML file."""
    return KML.read_kml_aois(_t(spark, root, "kml_files"))


def run_flatten_catalog_features(spark: SparkSession, root: str) -> DataFrame:
    """Every feature of every parseable catalogue snapshot, typed."""
    return C.flatten_catalog_features(_t(spark, root, "catalog_files")).select(
        "file_name", "feature_index", "collection", "layer", "pretty_name", "avg_gsd",
        "first_capture_date", "last_capture_date", "event_id", "event_name", "geom_type",
    )


def run_dedup_collections(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, each named collection's first listing."""
    return C.dedup_collections(C.flatten_catalog_features(_t(spark, root, "catalog_files")))


def run_parse_capture_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parsed capture dates and fetch stamp per listed feature."""
    return C.parse_capture_dates(C.flatten_catalog_features(_t(spark, root, "catalog_files")))


def run_select_aois(spark: SparkSession, root: str, ordinals=None, event_id=None) -> DataFrame:
    """AOIs picked by position or event id (all when neither is given)."""
    aois = A.list_aois(_t(spark, root, "catalog_files"), _t(spark, root, "kml_files"))
    return A.select_aois(aois, ordinals, event_id).select("aoi_ordinal", "name", "source_type")


def run_aoi_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Event id, name, collection, layer, GSD and area per AOI."""
    return A.aoi_metadata(INV.load_aois(spark, root))


def run_search_catalog(spark: SparkSession, root: str, wkt: str = DEFAULT_SEARCH_WKT,
                       layers=C.EVENT_LAYERS, max_records: int = 1000) -> DataFrame:
    """Collections of the given layers meeting a search polygon, newest first."""
    return C.search_catalog(spark, _t(spark, root, "catalog_files"), wkt, layers, max_records)


def run_build_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The typed catalogue of the newest readable snapshot, written as a table."""
    from inventa.session import work_dir

    cat = C.build_catalog(_t(spark, root, "catalog_files"))
    path = out or work_dir(spark, "catalog")
    cat.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "collection", "layer", "event_id", "event_name", "pretty_name", "avg_gsd", "first_capture_date",
        "last_capture_date", "area_km2", "fetch_date",
    )


def _catalog(spark, root):
    return C.build_catalog(_t(spark, root, "catalog_files"))


def run_sort_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.sort_catalog(_catalog(spark, root))


def run_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_summary(_catalog(spark, root))


def run_event_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.event_summary(_catalog(spark, root))


def run_merge_catalog_snapshots(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert every snapshot into the catalogue table keyed by collection."""
    from inventa.session import work_dir
    from inventa.sinks import tables as TB

    path = table or work_dir(spark, "catalog-merged")
    listings = C.snapshot_listings(_t(spark, root, "catalog_files"))
    TB.upsert_latest(spark, listings, path, key="collection", order=("last_fetched", "file_name"),
                     batch_id="all", min_cols={"first_seen": "first_seen"})
    return TB.read_latest(spark, path, key="collection", order=("last_fetched", "file_name"),
                          min_cols={"first_seen": "first_seen"}).select(
        "collection", "layer", "event_id", "event_name", "avg_gsd", "first_capture_date", "last_capture_date",
        "first_seen", "last_fetched",
    )


def run_route_regions(spark: SparkSession, root: str) -> DataFrame:
    return RT.route_regions(spark, INV.load_aois(spark, root)).select("aoi_ordinal", "region")


def run_route_nearest_region(spark: SparkSession, root: str) -> DataFrame:
    return RT.route_nearest_region(spark, INV.load_aois(spark, root))


def run_name_deliveries(spark: SparkSession, root: str, now=None) -> DataFrame:
    return A.name_deliveries(INV.load_aois(spark, root), _now_or_catalogue(spark, root, now))


def run_write_manifest(spark: SparkSession, root: str, now=None, schema_version: str = "1.0",
                       out: str | None = None) -> DataFrame:
    """One JSON manifest per AOI, written under ``out`` by AOI; returns them."""
    from inventa.session import work_dir
    from inventa.sinks import export as EX

    aois = INV.load_aois(spark, root)
    now = _now_or_catalogue(spark, root, now)
    man = EX.manifests(aois, A.name_deliveries(aois, now), now, schema_version)
    path = out or work_dir(spark, "manifests")
    EX.write_partitioned(man, path, fmt="json")
    return (spark.read.schema("batch_id string, creation_date string, capture_project string, wkt string, "
                              "schema_version string, aoi_ordinal long").json(path)
            .select("aoi_ordinal", "batch_id", "creation_date", "capture_project", "wkt", "schema_version"))


# --- whole-layer scans and transforms -------------------------------------------


def run_scan_layer_bbox(spark: SparkSession, root: str, box=DEFAULT_SCAN_BOX) -> DataFrame:
    return L.scan_layer_bbox(_t(spark, root, "structures"), box).select("structure_id", "parcel_id", "region")


def run_scan_regions(spark: SparkSession, root: str, regions=L.ALL_STATES) -> DataFrame:
    return L.scan_regions(spark, root, regions)


def run_union_regions(spark: SparkSession, root: str, regions=None) -> DataFrame:
    return L.union_regions(_t(spark, root, "parcels"), regions).select("parcel_id", "region")


def run_filter_polygonal(spark: SparkSession, root: str) -> DataFrame:
    g = _t(spark, root, "ground_features")
    return g.where(F.col("geom_type").isin("Polygon", "MultiPolygon") & F.col("geometry").isNotNull()).select(
        "feature_id", "layer", "geom_type"
    )


def run_export_geojson(spark: SparkSession, root: str, layer: str = "pools") -> DataFrame:
    from inventa.sinks import export as EX

    g = _t(spark, root, "ground_features").where(F.col("layer") == layer)
    return EX.geojson_lines(g)


def run_export_wkt(spark: SparkSession, root: str) -> DataFrame:
    from inventa.sinks import export as EX

    return EX.export_wkt(_t(spark, root, "parcels"))


def run_recode_roof(spark: SparkSession, root: str) -> DataFrame:
    s = _t(spark, root, "structures")
    return s.select(
        "structure_id", "parcel_id", "region",
        R.roof_shape("roof_shape_majority").alias("roof_shape"),
        R.roof_material("roof_material_majority").alias("roof_material"),
        R.roof_condition("roof_condition_general").alias("roof_condition"),
    )


def run_label_flags(spark: SparkSession, root: str) -> DataFrame:
    p = _t(spark, root, "parcels")
    return p.select(
        "parcel_id", "region",
        R.true_false("has_trampoline").alias("trampoline"),
        R.true_false("has_wooden_deck").alias("deck"),
        R.true_false("has_pool").alias("pool"),
        R.true_false("has_enclosure").alias("enclosure"),
        F.when(R.sport_court(), "TRUE").otherwise("FALSE").alias("sport_court"),
        F.col("pools_total_area").cast("double").alias("pool_area"),
    )


def run_round_tree_overlap(spark: SparkSession, root: str) -> DataFrame:
    s = _t(spark, root, "structures")
    return s.select("structure_id", "parcel_id", "region", R.round_tree_overlap("roof_tree_overlap_pct").alias("roof_tree"))


def run_conform_parcels(spark: SparkSession, root: str) -> DataFrame:
    c = P.conform_parcels(_t(spark, root, "parcels"))
    return c.select("parcel_id", "region", "has_pool", "has_trampoline", "has_wooden_deck", "has_enclosure",
                    "pools_total_area")


def run_reproject_structures(spark: SparkSession, root: str) -> DataFrame:
    s = _t(spark, root, "structures").select("structure_id", "parcel_id", "region", "geometry")
    d = s.withColumn("geometry", G.mercator_to_lonlat("geometry"))
    return d.select("structure_id", "parcel_id", "region", *G.bounds("geometry").values()).toDF(
        "structure_id", "parcel_id", "region", "xmin", "ymin", "xmax", "ymax"
    )


def run_measure_structures(spark: SparkSession, root: str) -> DataFrame:
    s = _t(spark, root, "structures").select("structure_id", "parcel_id", "region", "geom_type", "geometry")
    d = s.withColumn("geometry", G.mercator_to_lonlat("geometry"))
    m = d.select("structure_id", "parcel_id", "region", G.area_and_centroid("geometry").alias("m"),
                 G.shell_vertex_count("geometry", "geom_type").alias("n_vertices"))
    return m.select("structure_id", "parcel_id", "region", F.col("m.area").alias("area"), F.col("m.x").alias("cx"),
                    F.col("m.y").alias("cy"), "n_vertices")


def run_filter_attributes(spark: SparkSession, root: str, screens=None) -> DataFrame:
    return PR.filter_attributes(_t(spark, root, "parcels"), screens)


def run_overlap_area(spark: SparkSession, root: str) -> DataFrame:
    """Each building row against its own parcel rows, nationwide."""
    s = S.structures_in_degrees(_t(spark, root, "structures").select(*INV.STRUCTURE_COLS))
    s = s.withColumn("geometry", G.mercator_to_lonlat("geometry"))
    p = _t(spark, root, "parcels").select("parcel_id", "region", "geometry")
    return P.join_parcels(s, p, keys=()).select(
        "structure_id", "parcel_id", "structure_region", "parcel_region", "overlap", "share"
    )


# --- profiles -----------------------------------------------------------------------


def run_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return PR.value_counts(_t(spark, root, "structures"))


def run_top_roof_materials(spark: SparkSession, root: str) -> DataFrame:
    return PR.top_values(_t(spark, root, "structures"), "roof_material_majority", 5, "material")


def run_top_collections_by_parcels(spark: SparkSession, root: str) -> DataFrame:
    return PR.top_values(_t(spark, root, "parcels"), "imagery_collection_name", 10, "collection")


def run_collection_stats(spark: SparkSession, root: str) -> DataFrame:
    return PR.collection_stats(_t(spark, root, "parcels"))


def run_layer_totals(spark: SparkSession, root: str) -> DataFrame:
    return PR.layer_totals(_t(spark, root, "roof_features"))


def run_parcel_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.parcel_profile(_t(spark, root, "parcels"))


def run_parcel_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return PR.parcel_profile_approx(_t(spark, root, "parcels")).select(
        "region", "n", "n_steep", "area_median", "slope_median", "n_collections"
    )


def run_match_quality(spark: SparkSession, root: str) -> DataFrame:
    return PR.match_quality(_t(spark, root, "parcels"))


def run_match_diff_histogram(spark: SparkSession, root: str) -> DataFrame:
    return PR.histogram(_t(spark, root, "parcels"), "imagery_date_diff_days", 50)


def run_flag_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return PR.flag_prevalence(_t(spark, root, "parcels"))


def run_feature_density(spark: SparkSession, root: str) -> DataFrame:
    return PR.feature_density(_t(spark, root, "ground_features"), _t(spark, root, "parcels"))


def run_national_rollup(spark: SparkSession, root: str) -> DataFrame:
    parcels = _t(spark, root, "parcels")
    dens = PR.feature_density(_t(spark, root, "ground_features"), parcels)
    return PR.national_rollup(dens, parcels)


def run_parcel_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    return PR.parcel_feature_summary(_t(spark, root, "ground_features"), _t(spark, root, "parcels"))


def run_match_imagery(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root).where(F.col("layer") == "urban")
    cat = cat.withColumns(G.bounds("geometry"))
    return IM.match_imagery(_t(spark, root, "parcels"), cat)


def probe_point(spark: SparkSession, root: str) -> tuple[float, float]:
    """Default centre of the proximity jobs: the stated centroid of the parcel
    with the least id (a place that certainly has parcels around it)."""
    r = (_t(spark, root, "parcels").where(F.col("geometry").isNotNull())
         .agg(F.min_by(F.struct("longitude", "latitude"), "parcel_id").alias("p")).first())
    return (r.p.longitude, r.p.latitude)


def run_filter_near_point(spark: SparkSession, root: str, point=None,
                          radius: float = DEFAULT_RADIUS_DEG) -> DataFrame:
    point = point or probe_point(spark, root)
    p = _t(spark, root, "parcels").select("parcel_id", "region", "geometry", "xmin", "ymin", "xmax", "ymax")
    return S.near_point(p, point[0], point[1], radius).select("parcel_id", "region", "distance")


def run_nearest_parcels(spark: SparkSession, root: str, point=None, radius: float = DEFAULT_RADIUS_DEG,
                        k: int = 20) -> DataFrame:
    """The ``k`` nearest parcels: a top-k report, so the limit is the feature."""
    from pyspark.sql import Window

    near = run_filter_near_point(spark, root, point, radius)
    top = near.orderBy("distance", "parcel_id", "region").limit(k)
    w = Window.orderBy("distance", "parcel_id", "region")
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "parcel_id", "region", "distance")


def run_ground_features_in_parcels(spark: SparkSession, root: str) -> DataFrame:
    return _features_in_parcels(spark, root).select("parcel_id", "region", "feature_id", "layer", "own_parcel")


def _features_in_parcels(spark, root, layer=None):
    p = _t(spark, root, "parcels").where(F.col("geometry").isNotNull()).select(
        "parcel_id", "region", "imagery_collection_name", "geometry", "xmin", "ymin", "xmax", "ymax")
    g = _t(spark, root, "ground_features").select("feature_id", "layer", "parcel_id", "geometry", "xmin", "ymin",
                                                  "xmax", "ymax")
    if layer is not None:
        g = g.where(F.col("layer") == layer)
    pairs = S.join_contains(p, g)
    return pairs.select(
        F.col("l_parcel_id").alias("parcel_id"), F.col("l_region").alias("region"),
        F.col("l_imagery_collection_name").alias("collection"),
        F.col("r_feature_id").alias("feature_id"), F.col("r_layer").alias("layer"),
        F.coalesce(F.col("r_parcel_id") == F.col("l_parcel_id"), F.lit(False)).alias("own_parcel"),
    )


def run_top_collections_by_pools(spark: SparkSession, root: str) -> DataFrame:
    pairs = _features_in_parcels(spark, root, layer="pools")
    return PR.top_values(pairs, "collection", 10)


def run_structures_with_solar(spark: SparkSession, root: str) -> DataFrame:
    """Building rows meeting at least one solar panel, nationwide, in metres."""
    s = _t(spark, root, "structures").select("structure_id", "parcel_id", "region", "imagery_collection_name",
                                             "geometry", "xmin", "ymin", "xmax", "ymax")
    f = _t(spark, root, "roof_features").where(F.col("layer") == "solar_panels")
    return S.rows_meeting(s, f, key="structure_id", cell=S.FEATURE_CELL_M, tol=S.TOUCH_TOL_M).select(
        "structure_id", "parcel_id", "region", "imagery_collection_name"
    )


def run_solar_by_collection(spark: SparkSession, root: str) -> DataFrame:
    s = _t(spark, root, "structures")
    solar = run_structures_with_solar(spark, root).select("structure_id").distinct().withColumn("_solar", F.lit(True))
    b = s.groupBy("structure_id").agg(F.min("imagery_collection_name").alias("collection"))
    j = b.join(solar, "structure_id", "left")
    return j.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_buildings"), F.count_if(F.coalesce("_solar", F.lit(False))).alias("n_solar")
    ).withColumn("pct", F.lit(100.0) * F.col("n_solar") / F.col("n_buildings"))


# --- AOI-based building jobs ----------------------------------------------------


def run_filter_structures_by_aoi(spark: SparkSession, root: str) -> DataFrame:
    """Per AOI, the whole building rows whose footprint meets the AOI."""
    lay = INV.aoi_layers(spark, root, with_roof=False, with_parcels=False)
    return lay.structures.select("aoi_ordinal", "structure_id", "parcel_id", "region")


def run_filter_parcels_by_aoi(spark: SparkSession, root: str) -> DataFrame:
    """Per AOI, parcel rows with geometry meeting the AOI polygon."""
    lay = INV.aoi_layers(spark, root, with_roof=False, with_structures=False)
    return lay.parcels.select("aoi_ordinal", "parcel_id", "region")


def run_join_parcels(spark: SparkSession, root: str) -> DataFrame:
    """AOI-filtered buildings paired with AOI-filtered parcels on parcel_id."""
    lay = INV.aoi_layers(spark, root, with_roof=False)
    return P.join_parcels(lay.structures, lay.parcels).select(
        "aoi_ordinal", "structure_id", "parcel_id", "structure_region", "parcel_region", "overlap"
    )


def run_unmatched_structures(spark: SparkSession, root: str) -> DataFrame:
    """Per AOI: building rows, those without an AOI parcel, and their share."""
    lay = INV.aoi_layers(spark, root, with_roof=False)
    return P.unmatched_counts(lay.structures, lay.parcels)


def run_dedup_best_parcel(spark: SparkSession, root: str) -> DataFrame:
    """Each AOI building once, with the parcel it overlaps most."""
    lay = INV.aoi_layers(spark, root, with_roof=False)
    best = P.dedup_best_parcel(P.join_parcels(lay.structures, lay.parcels))
    return best.select("aoi_ordinal", "structure_id", "parcel_id", "structure_region", "overlap", "n_candidates")


def run_flag_roof_features(spark: SparkSession, root: str) -> DataFrame:
    lay = INV.aoi_layers(spark, root, with_parcels=False)
    return INV.flag_roof_features(lay.structures, lay.roof_features).select(
        "aoi_ordinal", "structure_id", "has_solar", "has_heater", "n_solar"
    )


def run_inventory_core(spark: SparkSession, root: str) -> DataFrame:
    """Per AOI building: best parcel, overlap and solar / heater flags."""
    return INV.inventory_core(INV.aoi_layers(spark, root))


def run_aoi_building_funnel(spark: SparkSession, root: str) -> DataFrame:
    lay = INV.aoi_layers(spark, root, with_roof=False)
    return INV.building_funnel(lay).select(
        "aoi_ordinal", "n_in", "n_unmatched", "n_pairs", "n_kept", "n_duplicates", "duplicate_pct"
    )


def run_extraction_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per AOI: rows loaded from its routed states, in the AOI, unmatched,
    removed as duplicates and written, with percentages."""
    lay = INV.aoi_layers(spark, root, with_roof=False)
    routes = RT.route_regions(spark, lay.aois).select("aoi_ordinal", "region")
    return INV.extraction_funnel(lay, routes, _t(spark, root, "structures"))


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    lay = INV.aoi_layers(spark, root, with_roof=False)
    return Q.check_unique(P.dedup_best_parcel(P.join_parcels(lay.structures, lay.parcels)))


def run_event_exposure(spark: SparkSession, root: str) -> DataFrame:
    return INV.event_exposure(INV.aoi_layers(spark, root))


def run_aoi_roof_mix(spark: SparkSession, root: str) -> DataFrame:
    lay = INV.aoi_layers(spark, root, with_roof=False)
    return INV.roof_mix(lay)


def run_to_annotation(spark: SparkSession, root: str) -> DataFrame:
    lay = INV.aoi_layers(spark, root, with_roof=False, with_parcels=False)
    return INV.to_annotation(lay.structures, lay.aois).select(
        "aoi_ordinal", "PEID", "LAYERNAME", "CAPTURE_PROJECT", "CHILD_AOI", "ROOFSOLARPANELDAMAGE",
        "ROOFWATERHEATERDAMAGE", "TARPONROOF", "geom_type")


def run_utm_zone_by_aoi(spark: SparkSession, root: str) -> DataFrame:
    lay = INV.aoi_layers(spark, root, with_roof=False, with_parcels=False)
    b = INV.buildings_of(lay.structures)
    return REG.group_zones(b, "aoi_ordinal").select("aoi_ordinal", "zone", "hemisphere", "epsg")


def run_extract_inventory(spark: SparkSession, root: str, dedup: bool = True, regularize: bool = True, ordinals=None,
                          event_id=None, profile: INV.DeliveryProfile = INV.DeliveryProfile(),
                          metadata: str = "fixed", out: str | None = None, now=None) -> DataFrame:
    """Publish the inventory, solar and heater layers and manifest of every AOI, or
    of those picked by position or event id, under ``out`` (default a new folder).
    Returns the 75-column inventory (plus ``aoi_ordinal``), read back from there."""
    from inventa.plans import delivery as DL
    from inventa.session import work_dir

    path = out or work_dir(spark, "deliveries")
    aois = A.select_aois(INV.load_aois(spark, root), ordinals, event_id)
    written = DL.write_delivery(spark, root, path, _now_or_catalogue(spark, root, now), aois, regularize, profile, metadata, dedup=dedup)
    return DL.delivered_inventory(spark, path, written)


def run_extract_inventory_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The older inventory without parcels, for every AOI."""
    lay = INV.aoi_layers(spark, root, with_parcels=False)
    return INV.to_inventory(INV.legacy_rows(lay), A.aoi_metadata(lay.aois), legacy=True)


def run_write_delivery(spark: SparkSession, root: str, out: str | None = None, now=None, ordinals=None, event_id=None,
                       profile: INV.DeliveryProfile = INV.DeliveryProfile(), metadata: str = "fixed") -> DataFrame:
    """Write the delivery (inventory, solar and heater layers, manifest) of every
    AOI, or of those picked by position or event id, and return the rows written per AOI and layer, read back from storage."""
    from inventa.plans import delivery as DL
    from inventa.session import work_dir

    path = out or work_dir(spark, "deliveries")
    aois = A.select_aois(INV.load_aois(spark, root), ordinals, event_id)
    DL.write_delivery(spark, root, path, _now_or_catalogue(spark, root, now), aois, profile=profile, metadata=metadata)
    return DL.delivered_counts(spark, path)


# --- squaring up ----------------------------------------------------------------------


def _regularized_structures(spark, root, params=None):
    s = _t(spark, root, "structures").select("structure_id", "parcel_id", "region", "geom_type", "geometry")
    s = s.withColumn("geometry", G.mercator_to_lonlat("geometry"))
    return REG.regularize(s, "region", params)


def run_regularize_footprints(spark: SparkSession, root: str) -> DataFrame:
    """Every building row squared up (UTM zone of its state's buildings)."""
    r = _regularized_structures(spark, root)
    return r.select(
        "structure_id", "parcel_id", "region", "regularized", "iou",
        G.shell_vertex_count("geometry_before", "geom_type").alias("vertices_before"),
        G.shell_vertex_count("geometry", "geom_type").alias("vertices_after"),
        G.polygon_wkt("geometry").alias("geometry_wkt"),
    )


def run_vertex_stats(spark: SparkSession, root: str) -> DataFrame:
    a = REG.audit(_regularized_structures(spark, root).withColumn("_all", F.lit("ALL")), "_all")
    return a.select("buildings_in", "buildings_out", "buildings_dropped", "vertices_before", "vertices_after",
                    "mean_reduction", "median_reduction", "mean_vertices_after", "median_vertices_after")


def run_area_preservation(spark: SparkSession, root: str) -> DataFrame:
    a = REG.audit(_regularized_structures(spark, root).withColumn("_all", F.lit("ALL")), "_all")
    return a.select("buildings_in", "area_change_mean_pct", "area_change_median_pct", "area_change_max_pct")


def run_footprint_orthogonality(spark: SparkSession, root: str) -> DataFrame:
    s = _t(spark, root, "structures").select("structure_id", "parcel_id", "region", "geom_type", "geometry")
    s = s.withColumn("geometry", G.mercator_to_lonlat("geometry"))
    return REG.orthogonality(s, "region")


def run_audit_regularization(spark: SparkSession, root: str) -> DataFrame:
    """Before/after report per AOI delivery of the deduplicated buildings."""
    lay = INV.aoi_layers(spark, root, with_roof=False)
    kept = INV.inventory_rows(lay, regularize=False, flags=False)
    reg = REG.regularize(kept.select("aoi_ordinal", "structure_id", "geom_type", "geometry"), "aoi_ordinal")
    names = A.name_deliveries(lay.aois, _now_or_catalogue(spark, root, None)).select(
        "aoi_ordinal", F.col("name").alias("delivery"))
    return REG.audit(reg, "aoi_ordinal").join(F.broadcast(names), "aoi_ordinal")


# --- quality ---------------------------------------------------------------------------


def run_check_geometry(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        Q.check_geometry(_t(spark, root, "structures"), "structures", metres=True),
        Q.check_geometry(_t(spark, root, "parcels"), "parcels", metres=False),
        Q.check_geometry(_t(spark, root, "roof_features"), "roof_features", metres=True),
        Q.check_geometry(_t(spark, root, "ground_features"), "ground_features", metres=False, allow_points=True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_check_contract(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_contract(INV.extract_inventory(spark, root, regularize=True))


# --- upstream parcel batches ------------------------------------------------------------


def run_explode_feature_arrays(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """One row per delivered ground feature. Rows whose features text does not
    parse are written to the new folder ``quarantine``."""
    from inventa.session import work_dir

    batches = _t(spark, root, "parcel_batches")
    B.unparsed(batches).write.parquet(quarantine or work_dir(spark, "unparsed-features"))
    return B.explode_feature_arrays(batches)


def run_ingest_parcel_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine bad batch rows, write exploded features and upsert the latest
    delivery per parcel; returns the latest deliveries."""
    from inventa.session import work_dir

    path = out or work_dir(spark, "parcel-ingest")
    B.ingest(spark, _t(spark, root, "parcel_batches"), _t(spark, root, "parcels"), path)
    return spark.read.parquet(f"{path}/latest").select(
        "parcel_id", "batch_file", "row_no", "received_at", "image_date", "latitude", "longitude",
        "n_features", "is_new",
    )


def run_merge_chunks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Consolidate ground features by state (sorted spatially) and reconcile."""
    from inventa.session import work_dir

    path = out or work_dir(spark, "ground-consolidated")
    return L.merge_chunks(spark, _t(spark, root, "ground_features"), path)
