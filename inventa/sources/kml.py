"""KML area-of-interest files.

Each row ``(file_name, body)`` is one KML document, parsed with Spark's
``from_xml``. Bodies that are empty or not well-formed land in the corrupt
record column and give no placemarks. Placemarks keep their 0-based index in
document order, counting every placemark, so that unnamed ones can be named
``{file stem}_{index}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RING = "struct<LinearRing: struct<coordinates: string>>"
_POLY = f"struct<outerBoundaryIs: {_RING}, innerBoundaryIs: array<{_RING}>>"
_PLACEMARK = (
    f"struct<name: string, Polygon: {_POLY}, MultiGeometry: struct<Polygon: array<{_POLY}>>, "
    "Point: struct<coordinates: string>, LineString: struct<coordinates: string>>"
)
KML_SCHEMA = f"struct<Document: struct<Placemark: array<{_PLACEMARK}>>, _corrupt: string>"


def coordinates_ring(text: Column) -> Column:
    """KML ``lon,lat[,alt]`` tuples separated by white space to a vertex list."""
    tuples = F.filter(F.split(F.trim(text), r"\s+"), lambda t: t != "")
    return F.transform(
        tuples,
        lambda t: F.struct(F.split(t, ",")[0].cast("double").alias("x"), F.split(t, ",")[1].cast("double").alias("y")),
    )


def _polygon(p: Column) -> Column:
    shell = coordinates_ring(p.outerBoundaryIs.LinearRing.coordinates)
    holes = F.transform(F.coalesce(p.innerBoundaryIs, F.array()), lambda r: coordinates_ring(r.LinearRing.coordinates))
    return F.concat(F.array(shell), holes)


def placemarks(kml_files: DataFrame) -> DataFrame:
    """Every placemark of every readable KML file, with its geometry kind."""
    x = F.from_xml("body", KML_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    docs = kml_files.select("file_name", x.alias("k")).where(F.col("k._corrupt").isNull() & F.col("k.Document").isNotNull())
    pm = docs.select("file_name", F.posexplode(F.coalesce("k.Document.Placemark", F.array())).alias("placemark_index", "p"))
    mg = F.col("p.MultiGeometry.Polygon")
    kind = (
        F.when(F.col("p.Polygon").isNotNull(), F.lit("Polygon"))
        .when(mg.isNotNull() & (F.size(mg) > 0), F.lit("MultiPolygon"))
        .when(F.col("p.Point").isNotNull(), F.lit("Point"))
        .otherwise(F.lit("Other"))
    )
    geometry = (
        F.when(kind == "Polygon", F.array(_polygon(F.col("p.Polygon"))))
        .when(kind == "MultiPolygon", F.transform(mg, _polygon))
    )
    stem = F.regexp_replace(F.regexp_extract("file_name", r"([^/\\]*)$", 1), r"\.kml$", "")
    name = F.trim(F.col("p.name"))
    return pm.select(
        "file_name",
        F.col("placemark_index").cast("long").alias("placemark_index"),
        F.when(name.isNotNull() & (name != ""), name)
        .otherwise(F.concat(stem, F.lit("_"), F.col("placemark_index").cast("string")))
        .alias("name"),
        kind.alias("kml_kind"),
        geometry.alias("geometry"),
    )


def read_kml_aois(kml_files: DataFrame) -> DataFrame:
    """Polygon placemarks with hole and shell-vertex counts."""
    return (
        placemarks(kml_files)
        .where(F.col("kml_kind") == "Polygon")
        .select(
            "file_name",
            "placemark_index",
            "name",
            (F.size(F.col("geometry")[0]) - 1).cast("long").alias("n_holes"),
            F.size(F.col("geometry")[0][0]).cast("long").alias("n_vertices"),
        )
    )
