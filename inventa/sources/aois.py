"""Areas of interest (AOIs): one numbered list from the catalogue and KML.

Catalogue AOIs are the event collections of the newest readable snapshot;
KML AOIs are polygonal placemarks. The list is small by nature (one row per
event polygon), so it is numbered with a global window and broadcast to the
layer scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.functions import geosql as GS
from inventa.sources import catalog as C
from inventa.sources import kml as KML

# Constant layer name given to every AOI's building delivery.
DELIVERY_LAYER = "pre_event_structures"


def catalogue_aois(files: DataFrame) -> DataFrame:
    flat = C.flatten_catalog_features(C.newest_parseable(files))
    ev = flat.where(F.col("layer").isin(*C.EVENT_LAYERS))
    firsts = C.first_listing(ev, C.EVENT_LAYERS)
    return firsts.select(
        F.coalesce("pretty_name", "collection").alias("name"),
        F.lit("API").alias("source_type"),
        F.lit(None).cast("string").alias("source_path"),
        F.col("collection").alias("collection_id"),
        "layer",
        "geometry",
        F.col("event_id").alias("catalog_event_id"),
        F.col("event_name").alias("catalog_event_name"),
        F.col("avg_gsd").alias("catalog_avg_gsd"),
        F.col("first_capture_date").alias("catalog_first_capture"),
        F.lit(0).alias("_src"),
        C.layer_rank("layer", C.EVENT_LAYERS).alias("_k1"),
        F.lit(None).cast("string").alias("_k2"),
        F.col("feature_index").alias("_k3"),
    )


def kml_aois(kml_files: DataFrame) -> DataFrame:
    pm = KML.placemarks(kml_files).where(F.col("kml_kind").isin("Polygon", "MultiPolygon"))
    return pm.select(
        "name",
        F.lit("KML").alias("source_type"),
        F.col("file_name").alias("source_path"),
        F.lit(None).cast("string").alias("collection_id"),
        F.lit(None).cast("string").alias("layer"),
        "geometry",
        F.lit(None).cast("string").alias("catalog_event_id"),
        F.lit(None).cast("string").alias("catalog_event_name"),
        F.lit(None).cast("double").alias("catalog_avg_gsd"),
        F.lit(None).cast("timestamp").alias("catalog_first_capture"),
        F.lit(1).alias("_src"),
        F.lit(0).alias("_k1"),
        F.col("file_name").alias("_k2"),
        F.col("placemark_index").alias("_k3"),
    )


def list_aois(files: DataFrame, kml_files: DataFrame, check_nonempty: bool = True) -> DataFrame:
    """Numbered AOIs: catalogue event collections first, then KML placemarks.

    Columns: ``aoi_ordinal, aoi_id, name, source_type, source_path,
    collection_id, layer, geometry, geom_type, xmin, ymin, xmax, ymax,
    geometry_wkt`` and the catalogue's own event id and name. The ordinal is a
    position and moves as the list grows; ``aoi_id`` comes from the collection,
    or the KML file and placemark name, and stays. Raises ``ValueError`` when no AOI is
    found at all.
    """
    both = catalogue_aois(files).unionByName(kml_aois(kml_files))
    w = Window.orderBy("_src", "_k1", "_k2", "_k3")
    base = F.coalesce("collection_id", F.concat_ws("/", "source_path", "name"))
    aois = (
        both.withColumn("aoi_ordinal", F.row_number().over(w).cast("long"))
        .withColumn("aoi_id", F.concat_ws(".", base, F.row_number().over(Window.partitionBy(base).orderBy("aoi_ordinal"))))
        .withColumn("geom_type", F.when(F.size("geometry") > 1, "MultiPolygon").otherwise("Polygon"))
        .withColumns(G.bounds("geometry"))
        .withColumn("geometry_wkt", G.polygon_wkt("geometry"))
        .drop("_src", "_k1", "_k2", "_k3")
    )
    if check_nonempty and aois.limit(1).count() == 0:
        raise ValueError("no area of interest found in the catalogue or the KML files")
    return aois


def select_aois(aois: DataFrame, ordinals=None, event_id=None) -> DataFrame:
    """Pick AOIs by 1-based positions, or catalogue AOIs by event id.

    An ordinal outside ``1..count`` raises ``ValueError``. With neither
    argument every AOI is returned.
    """
    if ordinals is not None:
        wanted = sorted({int(o) for o in ordinals})
        n = aois.count()
        bad = [o for o in wanted if o < 1 or o > n]
        if bad:
            raise ValueError(f"AOI positions {bad} are outside 1..{n}")
        return aois.where(F.col("aoi_ordinal").isin(wanted))
    if event_id is not None:
        return aois.where((F.col("source_type") == "API") & (F.col("catalog_event_id") == F.lit(event_id)))
    return aois


def aoi_metadata(aois: DataFrame, utm_zone: int = 55, south: bool = True, metadata: str = "fixed") -> DataFrame:
    """Event id and name, collection, delivery layer, GSD and area in km².

    ``metadata="fixed"`` (default) uses the collection id (or the KML name) as
    event id, the constant delivery layer and a GSD of 0.0;
    ``metadata="catalog"`` takes the event id, event name, layer and GSD
    listed in the catalogue, falling back to the fixed values when absent.
    Area is planar after projecting the AOI to one fixed UTM zone (55 south by
    default), holes subtracted.
    """
    utm = G.lonlat_to_utm_sql(GS.ident("geometry"), str(int(utm_zone)), "true" if south else "false")
    area_km2 = (F.expr(GS.area(utm)) / F.lit(1e6)).alias("area_km2")
    collection = F.coalesce("collection_id", "name")
    if metadata == "catalog":
        return aois.select(
            "aoi_ordinal",
            F.coalesce("catalog_event_id", collection).alias("event_id"),
            F.coalesce("catalog_event_name", "name").alias("event_name"),
            collection.alias("collection"),
            F.coalesce("layer", F.lit(DELIVERY_LAYER)).alias("layer"),
            F.coalesce("catalog_avg_gsd", F.lit(0.0)).alias("avg_gsd"),
            area_km2,
        )
    if metadata != "fixed":
        raise ValueError(f"metadata must be 'fixed' or 'catalog', not {metadata!r}")
    return aois.select(
        "aoi_ordinal",
        collection.alias("event_id"),
        F.col("name").alias("event_name"),
        collection.alias("collection"),
        F.lit(DELIVERY_LAYER).alias("layer"),
        F.lit(0.0).alias("avg_gsd"),
        area_km2,
    )


def name_deliveries(aois: DataFrame, now) -> DataFrame:
    """``{collection}_DA_pre-event`` and the legacy timestamped name."""
    now_col = F.lit(now).cast("timestamp") if not hasattr(now, "_jc") else now
    legacy = F.concat(
        F.translate(F.lower("name"), " /", "__"),
        F.lit("_pre_event_"),
        F.date_format(now_col, "yyyyMMdd_HHmmss"),
    )
    return aois.select(
        "aoi_ordinal",
        F.concat(F.coalesce("collection_id", "name"), F.lit("_DA_pre-event")).alias("name"),
        legacy.alias("legacy_name"),
    )
