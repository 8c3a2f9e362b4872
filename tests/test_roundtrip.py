"""Exports read back to the values they were made from."""

import json
import math

from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.functions import geosql as GS
from inventa.plans import jobs as J
from inventa.sources.tables import read_table


def test_geojson_lines_parse_back_to_rows(spark, small):
    lines = {r.feature_id: json.loads(r.line) for r in J.run_export_geojson(spark, small).collect()}
    src = read_table(spark, small, "ground_features").where("layer = 'pools'").collect()
    assert len(lines) == len(src)
    for row in src:
        f = lines[row.feature_id]
        assert f["type"] == "Feature"
        assert f["properties"]["parcel_id"] == row.parcel_id
        assert f["properties"]["feature_area"] == row.feature_area
        if row.geom_type == "Polygon":
            assert f["geometry"]["coordinates"] == [[[v.x, v.y] for v in ring] for ring in row.geometry[0]]


def test_wkt_round_trips_exactly(spark, small):
    p = read_table(spark, small, "parcels").where(F.col("geometry").isNotNull())
    back = p.select("geometry", G.parse_wkt_polygon(G.polygon_wkt("geometry")).alias("again"))
    assert back.where(F.col("geometry") != F.col("again")).count() == 0


def test_plain_decimal_has_no_exponent(spark):
    vals = [1e-9, 1.5e-4, 153.0, -0.001, 12345678.25, 1e22, 0.0, -33.123456789012]
    df = spark.createDataFrame([(v,) for v in vals], "v double").select("v", G.plain_decimal("v").alias("s"))
    for r in df.collect():
        assert "E" not in r.s and "e" not in r.s
        assert float(r.s) == r.v
        assert not math.isnan(float(r.s))


def test_release_work_removes_only_own_folders(spark, small, tmp_path):
    import os

    from inventa.session import materialize, release_work

    keep = tmp_path / "keep.txt"
    keep.write_text("not ours")
    df = materialize(spark.range(10), "release-check")
    path = df.inputFiles()[0]
    assert release_work(spark) >= 1
    assert not os.path.exists(path.replace("file:", ""))
    assert keep.exists()


def test_coordinates_are_plain_decimals_at_the_limits_of_exponent_form(spark):
    texts = {0.001: "0.001", 0.0005: "0.0005", -0.25: "-0.25", 151.0: "151", 0.0: "0", 1234567.5: "1234567.5", 1e7: "10000000", -12345678.5: "-12345678.5"}
    rows = spark.createDataFrame([(x,) for x in texts] + [(None,)], "x double").selectExpr("x", GS.plain_decimal("x") + " AS text").collect()
    assert {r.x: r.text for r in rows} == texts | {None: None}
