"""Imagery catalogue snapshots.

The catalogue arrives as GeoJSON FeatureCollection snapshots, one per fetch,
stored as rows ``(file_name, fetched_at, body)``. Bodies are parsed with
``from_json``; the geometry coordinates are read as raw JSON text first and
then parsed again by geometry type, since their nesting depth depends on it.
A body that does not parse as a FeatureCollection is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.functions import geosql as GS

FEATURE_COLLECTION_SCHEMA = (
    "struct<type:string, features:array<struct<type:string, id:string, "
    "geometry:struct<type:string, coordinates:string>, "
    "properties:struct<collection:string, layer:string, `pretty-name`:string, `avg-gsd`:double, "
    "`first-capture-date`:string, `last-capture-date`:string, `event-id`:string, `event-name`:string>>>>"
)

# Layer precedence when one collection is listed under several layers.
LAYER_ORDER = ("urban", "event", "event-priority")
# Layers that hold event (post-disaster) collections, in listing order.
EVENT_LAYERS = ("event", "event-priority")

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"


def parse_instant(text) -> Column:
    """ISO-8601 instant with ``Z`` or an offset; anything else is null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t))


def layer_rank(layer, order=LAYER_ORDER) -> Column:
    c = F.col(layer) if isinstance(layer, str) else layer
    expr = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        expr = F.when(c == name, F.lit(i)).otherwise(expr)
    return expr


def _geojson_geometry(gtype: Column, coords: Column) -> Column:
    def vtx(v):
        return F.struct(v[0].alias("x"), v[1].alias("y"))

    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    point = F.from_json(coords, "array<double>")
    return (
        F.when(gtype == "Polygon", F.array(F.transform(poly, lambda r: F.transform(r, vtx))))
        .when(gtype == "MultiPolygon", F.transform(multi, lambda p: F.transform(p, lambda r: F.transform(r, vtx))))
        .when(gtype == "Point", F.array(F.array(F.array(vtx(point)))))
    )


def parse_snapshots(files: DataFrame) -> DataFrame:
    """One row per snapshot file with ``parsed`` telling whether the body is a
    FeatureCollection, and its features array."""
    j = F.from_json("body", FEATURE_COLLECTION_SCHEMA)
    return files.select(
        "file_name",
        "fetched_at",
        j.features.alias("features"),
        ((j.type == "FeatureCollection") & j.features.isNotNull()).alias("parsed"),
    ).withColumn("parsed", F.coalesce("parsed", F.lit(False)))


def flatten_catalog_features(files: DataFrame) -> DataFrame:
    """Every listed feature of every parseable snapshot, properties typed.

    ``feature_index`` is the 0-based position in the file. Blank names and all
    geometry types are kept; unparseable capture dates become null and their
    raw text stays in ``first_capture_text`` / ``last_capture_text``.
    """
    snaps = parse_snapshots(files).where("parsed")
    f = snaps.select("file_name", "fetched_at", F.posexplode("features").alias("feature_index", "f"))
    p = F.col("f.properties")
    return f.select(
        "file_name",
        "fetched_at",
        F.col("feature_index").cast("long").alias("feature_index"),
        p["collection"].alias("collection"),
        p["layer"].alias("layer"),
        p["pretty-name"].alias("pretty_name"),
        p["avg-gsd"].alias("avg_gsd"),
        p["first-capture-date"].alias("first_capture_text"),
        p["last-capture-date"].alias("last_capture_text"),
        parse_instant(p["first-capture-date"]).alias("first_capture_date"),
        parse_instant(p["last-capture-date"]).alias("last_capture_date"),
        p["event-id"].alias("event_id"),
        p["event-name"].alias("event_name"),
        F.col("f.geometry.type").alias("geom_type"),
        _geojson_geometry(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("geometry"),
    )


def parse_capture_dates(flat: DataFrame) -> DataFrame:
    """Parsed capture dates per listed feature, the fetch stamp and a count of
    non-null date texts that failed to parse."""
    bad = (
        F.when(F.col("first_capture_text").isNotNull() & F.col("first_capture_date").isNull(), 1).otherwise(0)
        + F.when(F.col("last_capture_text").isNotNull() & F.col("last_capture_date").isNull(), 1).otherwise(0)
    )
    return flat.select(
        "file_name",
        "feature_index",
        F.col("first_capture_date").alias("first"),
        F.col("last_capture_date").alias("last"),
        F.col("fetched_at").alias("fetch_date"),
        bad.cast("long").alias("bad_dates"),
    )


def _named(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("collection").isNotNull() & (F.trim("collection") != ""))


def dedup_collections(flat: DataFrame) -> DataFrame:
    """Per snapshot and collection, the first listing by layer order
    (urban, event, event-priority, then other layers by name), then feature
    order; with the number of listings of that collection in the file."""
    named = _named(flat)
    order = F.struct(layer_rank("layer"), F.when(layer_rank("layer") == len(LAYER_ORDER), F.col("layer")), "feature_index")
    return named.groupBy("file_name", "collection").agg(
        F.min_by(F.struct(F.col("layer").alias("kept_layer"), "feature_index"), order).alias("k"),
        F.count(F.lit(1)).alias("n_listings"),
    ).select("file_name", "collection", "k.kept_layer", "k.feature_index", "n_listings")


def newest_parseable(files: DataFrame) -> DataFrame:
    """The one snapshot with the greatest ``fetched_at`` (ties: greater name)
    whose body parses. Snapshots are few, so this is a tiny aggregate."""
    snaps = parse_snapshots(files).where("parsed")
    best = snaps.agg(F.max(F.struct("fetched_at", "file_name")).alias("m")).select("m.file_name")
    return files.join(best, "file_name", "left_semi")


def first_listing(flat: DataFrame, order=LAYER_ORDER) -> DataFrame:
    """Keep each collection's first listing per file by layer precedence, then
    feature order. Only Polygon / MultiPolygon features with a non-blank
    collection take part."""
    cands = _named(flat).where(F.col("geom_type").isin("Polygon", "MultiPolygon"))
    w = Window.partitionBy("file_name", "collection").orderBy(
        layer_rank("layer", order), F.col("layer"), F.col("feature_index")
    )
    return cands.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def catalogue_rows(flat: DataFrame) -> DataFrame:
    """Typed catalogue rows with Web Mercator area in km²."""
    return flat.select(
        "collection",
        "layer",
        "event_id",
        "event_name",
        "pretty_name",
        "avg_gsd",
        "first_capture_date",
        "last_capture_date",
        (F.expr(GS.area(GS.lonlat_to_mercator(GS.ident("geometry")))) / F.lit(1e6)).alias("area_km2"),
        F.col("fetched_at").alias("fetch_date"),
        "geom_type",
        "geometry",
        "file_name",
        "feature_index",
    )


def build_catalog(files: DataFrame) -> DataFrame:
    """One typed row per collection of the newest readable snapshot."""
    flat = flatten_catalog_features(newest_parseable(files))
    return catalogue_rows(first_listing(flat))


def merge_catalog_snapshots(files: DataFrame) -> DataFrame:
    """Upsert of all snapshots keyed by collection: the listing from the file
    with the greatest ``fetched_at`` wins (ties: greater file name), whatever
    order files arrive in; ``first_seen`` is the earliest fetch listing it.

    The per-collection choice is an aggregate with map-side partial
    aggregation, so a collection listed in every snapshot does not gather
    its listings into one task.
    """
    listings = first_listing(flatten_catalog_features(files))
    row = F.struct(
        "layer", "event_id", "event_name", "avg_gsd", "first_capture_date", "last_capture_date",
        F.col("fetched_at").alias("last_fetched"),
    )
    return listings.groupBy("collection").agg(
        F.max_by(row, F.struct("fetched_at", "file_name")).alias("w"),
        F.min("fetched_at").alias("first_seen"),
    ).select(
        "collection", "w.layer", "w.event_id", "w.event_name", "w.avg_gsd", "w.first_capture_date",
        "w.last_capture_date", "first_seen", "w.last_fetched",
    )


def sort_catalog(catalog: DataFrame) -> DataFrame:
    """Rank by newest capture, then event name, then collection; missing last."""
    w = Window.orderBy(
        F.col("last_capture_date").desc_nulls_last(),
        F.col("event_name").asc_nulls_last(),
        F.col("collection").asc_nulls_last(),
    )
    return catalog.select(
        F.row_number().over(w).cast("long").alias("rank"), "collection", "last_capture_date", "event_name"
    )


def catalog_summary(catalog: DataFrame) -> DataFrame:
    return catalog.agg(
        F.count(F.lit(1)).alias("n_collections"),
        F.sum("area_km2").alias("total_area_km2"),
        F.avg("avg_gsd").alias("gsd_mean"),
        F.min("avg_gsd").alias("gsd_min"),
        F.max("avg_gsd").alias("gsd_max"),
    )


def event_summary(catalog: DataFrame) -> DataFrame:
    """Per event name (nulls dropped): collections, area, latest capture."""
    return (
        catalog.where(F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(
            F.count("collection").alias("n_collections"),
            F.sum("area_km2").alias("total_area_km2"),
            F.max("last_capture_date").alias("latest_capture"),
        )
        .orderBy(F.col("latest_capture").desc_nulls_last(), "event_name")
    )


def search_catalog(spark, files: DataFrame, wkt: str, layers=EVENT_LAYERS, max_records: int = 1000) -> DataFrame:
    """Listings of the newest snapshot in ``layers`` whose polygon meets the
    search polygon (WKT, lon/lat, planar), newest capture first, capped at
    ``max_records`` (the cap is the feature: it is the search's record limit).
    """
    from inventa.functions import udfs as U

    flat = flatten_catalog_features(newest_parseable(files)).where(
        F.col("layer").isin(list(layers)) & F.col("geom_type").isin("Polygon", "MultiPolygon"))
    x0, y0, x1, y1 = G.wkt_bounds(wkt)
    cand = flat.withColumns(G.bounds("geometry")).where(
        (F.col("xmax") >= x0) & (F.col("xmin") <= x1) & (F.col("ymax") >= y0) & (F.col("ymin") <= y1))
    cand = cand.withColumn("_s", G.parse_wkt_polygon(F.lit(wkt)))
    hit = cand.where(U.st_intersects(F.col("geometry"), F.col("_s"), 0.0))
    return hit.select("collection", "layer", "last_capture_date").orderBy(
        F.col("last_capture_date").desc_nulls_last(), F.col("collection").asc_nulls_last(),
        F.col("layer").asc_nulls_last()).limit(int(max_records))


def snapshot_listings(files: DataFrame) -> DataFrame:
    """Each snapshot's first listing per named polygon collection, stamped with
    its file's fetch time (``last_fetched`` and ``first_seen`` both start as it)."""
    first = first_listing(flatten_catalog_features(files))
    return first.select(
        "collection", "layer", "event_id", "event_name", "avg_gsd", "first_capture_date", "last_capture_date",
        F.col("fetched_at").alias("last_fetched"), F.col("fetched_at").alias("first_seen"), "file_name",
    )
