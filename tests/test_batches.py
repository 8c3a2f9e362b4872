"""Parcel batch ingest and the streaming upserts equal their batch form."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inventa.plans.jobs import run_explode_feature_arrays
from inventa.sources import catalog as C
from inventa.streaming import upserts as UP

# Made-up upstream batch rows: a redelivery, a late file, junk and repeats.
FEATS = '{"pools": [{"type": "inground", "area": 30.5, "geometry": "POINT (150.1 -34.1)"}], "vehicles": []}'
ROWS = [
    ("b1.csv", 1, dt.datetime(2024, 1, 1), "p1", -34.1, 150.1, "2024-01-01", "POLYGON ((150 -34, 151 -34, 151 -33, 150 -34))", FEATS),
    ("b1.csv", 1, dt.datetime(2024, 1, 1), "p1", -34.1, 150.1, "2024-01-01", "POLYGON ((150 -34, 151 -34, 151 -33, 150 -34))", FEATS),
    ("b1.csv", 2, dt.datetime(2024, 1, 1), " ", -34.1, 150.1, "2024-01-01", "POLYGON ((150 -34, 151 -34, 151 -33, 150 -34))", FEATS),
    ("b1.csv", 3, dt.datetime(2024, 1, 1), "p2", -34.1, 150.1, "2024-01-01", None, FEATS),
    ("b1.csv", 4, dt.datetime(2024, 1, 1), "p3", -34.1, 150.1, "2024-01-01", "POLYGON ((150 -34, 151 -34, 151 -33, 150 -34))", '{"pools": [{"type"'),
    ("b3.csv", 1, dt.datetime(2024, 3, 1), "p1", -34.1, 150.1, "2024-03-01", "POLYGON ((150 -34, 151 -34, 151 -33, 150 -34))", '{"pools": []}'),
    ("b2.csv", 1, dt.datetime(2024, 2, 1), "p1", -34.1, 150.1, "2024-02-01", "POLYGON ((150 -34, 151 -34, 151 -33, 150 -34))", FEATS),
    ("b2.csv", 2, dt.datetime(2024, 2, 1), "p4", -34.1, 150.1, "04/02/2024", "POLYGON ((150 -34, 151 -34, 151 -33, 150 -34))", FEATS),
]


@pytest.fixture(scope="module")
def batches(spark):
    return spark.createDataFrame(ROWS, UP.BATCH_SCHEMA)


@pytest.fixture(scope="module")
def parcels(spark):
    return spark.createDataFrame([("p1", "NSW"), ("p1", "QLD")], "parcel_id string, region string")


def _stage(spark, df, col, order, base, start=0):
    for i, name in enumerate(order, start=start):
        df.where(df[col] == name).coalesce(1).write.parquet(f"{base}/{i:03d}")


def test_catalog_stream_equals_merge(spark, tmp_path):
    from tests.test_catalog import fc, feature

    files = spark.createDataFrame([
        ("a.json", dt.datetime(2024, 1, 1), fc(feature("c1", "event"), feature("c2", "urban"))),
        ("b.json", dt.datetime(2024, 3, 1), fc(feature("c1", "urban"))),
        ("c.json", dt.datetime(2024, 2, 1), fc(feature("c1", "event-priority"), feature("c2", "event"))),
        ("d.json", dt.datetime(2024, 4, 1), "{not json"),
    ], UP.CATALOG_SCHEMA)
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _stage(spark, files, "file_name", ["a.json", "b.json", "c.json", "d.json"], src)
    UP.stream_catalog(spark, f"{src}/*", table, ckpt)
    cols = ["collection", "layer", "event_id", "first_capture_date", "last_capture_date", "first_seen", "last_fetched"]
    got = sorted(tuple(r) for r in UP.read_catalog(spark, table).select(cols).collect())
    want = sorted(tuple(r) for r in C.merge_catalog_snapshots(files).select(cols).collect())
    assert got == want


def test_stream_updates_the_parcel_table(spark, batches, parcels, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    _stage(spark, batches, "batch_file", ["b1.csv", "b3.csv", "b2.csv"], src)
    UP.stream_parcel_batches(spark, f"{src}/*", table, str(tmp_path / "ckpt"))
    known = parcels.withColumn("image_date", F.lit("2020-01-01")).withColumn("ground_slope", F.lit(3.5))
    got = UP.read_upserted_parcels(spark, table, known).select("parcel_id", "region", "image_date", "ground_slope").collect()
    # p1 is in two state files; p4 is new and lies in the box of NSW. Dates stay as delivered.
    assert sorted(map(tuple, got)) == [
        ("p1", "NSW", "2024-03-01", 3.5), ("p1", "QLD", "2024-03-01", 3.5), ("p4", "NSW", "04/02/2024", None)]


def test_rows_that_do_not_parse_are_quarantined(spark, batches, tmp_path):
    batches.write.parquet(str(tmp_path / "parcel_batches.parquet"))
    features = run_explode_feature_arrays(spark, str(tmp_path), str(tmp_path / "bad"))
    assert features.where("row_no = 4").count() == 0
    assert [(r.batch_file, r.row_no) for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [("b1.csv", 4)]
