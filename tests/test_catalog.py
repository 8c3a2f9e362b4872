"""Catalogue snapshots, KML placemarks and the AOI list."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inventa.sources import aois as A
from inventa.sources import catalog as C
from inventa.sources import kml as KML

# Made-up catalogue snapshots and KML documents for these tests.
POLY = '{"type":"Polygon","coordinates":[[[150,-34],[151,-34],[151,-33],[150,-34]]]}'


def feature(coll, layer, first="2024-01-01T00:00:00Z", last="2024-01-10T00:00:00Z", geom=POLY):
    return ('{"type":"Feature","geometry":%s,"properties":{"collection":%s,"layer":"%s","pretty-name":null,'
            '"avg-gsd":0.1,"first-capture-date":"%s","last-capture-date":"%s","event-id":"e-%s","event-name":"E %s"}}'
            % (geom, "null" if coll is None else '"%s"' % coll, layer, first, last, coll, coll))


def fc(*features):
    return '{"type":"FeatureCollection","features":[%s]}' % ",".join(features)


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        ("a.json", dt.datetime(2024, 1, 1), fc(feature("c1", "event"), feature("c2", "urban"))),
        ("b.json", dt.datetime(2024, 3, 1), fc(feature("c1", "event-priority", last="bad"), feature(" ", "event"),
                                              feature("c1", "event"), feature("c3", "event"))),
        ("c.json", dt.datetime(2024, 2, 1), fc(feature("c1", "urban"), feature("c3", "urban"))),
        ("d.json", dt.datetime(2024, 4, 1), '{"type":"FeatureCollection","features":[{"type"'),
    ]
    return spark.createDataFrame(rows, "file_name string, fetched_at timestamp, body string")


def test_newest_parseable_snapshot_is_used(spark, files):
    assert [r.file_name for r in C.newest_parseable(files).collect()] == ["b.json"]


def test_first_listing_follows_layer_then_feature_order(spark, files):
    b = {r.collection: (r.layer, r.feature_index) for r in C.build_catalog(files).collect()}
    assert b == {"c1": ("event", 2), "c3": ("event", 3)}


def test_bad_dates_become_null(spark, files):
    rows = C.parse_capture_dates(C.flatten_catalog_features(files)).where("file_name = 'b.json'").collect()
    by = {r.feature_index: r for r in rows}
    assert by[0].last is None and by[0].bad_dates == 1 and by[2].bad_dates == 0


def test_merge_keeps_newest_fetch_whatever_the_order(spark, files):
    m = {r.collection: r for r in C.merge_catalog_snapshots(files).collect()}
    assert m["c1"].layer == "event" and m["c1"].last_fetched == dt.datetime(2024, 3, 1)
    assert m["c1"].first_seen == dt.datetime(2024, 1, 1)
    assert m["c3"].last_fetched == dt.datetime(2024, 3, 1) and m["c3"].first_seen == dt.datetime(2024, 2, 1)
    assert m["c2"].layer == "urban"


KML_DOC = """<?xml version="1.0"?><kml><Document>
<Placemark><name>  Storm   One </name><Polygon><outerBoundaryIs><LinearRing><coordinates>
150,-34 151,-34 151,-33 150,-34</coordinates></LinearRing></outerBoundaryIs>
<innerBoundaryIs><LinearRing><coordinates>150.2,-33.9 150.4,-33.9 150.3,-33.8 150.2,-33.9</coordinates></LinearRing></innerBoundaryIs>
</Polygon></Placemark>
<Placemark><Point><coordinates>150,-34</coordinates></Point></Placemark>
<Placemark><name> </name><Polygon><outerBoundaryIs><LinearRing><coordinates>
152,-34 153,-34 153,-33 152,-34</coordinates></LinearRing></outerBoundaryIs></Polygon></Placemark>
</Document></kml>"""


def test_kml_placemarks_are_named_after_file_and_position(spark):
    kml = spark.createDataFrame([("dir/cells.kml", KML_DOC), ("empty.kml", ""), ("cut.kml", "<kml><Docu")],
                                "file_name string, body string")
    got = {(r.placemark_index, r.name, r.n_holes, r.n_vertices) for r in KML.read_kml_aois(kml).collect()}
    assert got == {(0, "Storm   One", 1, 4), (2, "cells_2", 0, 4)}


def test_aoi_list_numbers_catalogue_first_and_fails_when_empty(spark, files):
    kml = spark.createDataFrame([("cells.kml", KML_DOC)], "file_name string, body string")
    aois = A.list_aois(files, kml).orderBy("aoi_ordinal").collect()
    assert [(a.aoi_ordinal, a.source_type, a.name) for a in aois] == [
        (1, "API", "c1"), (2, "API", "c3"), (3, "KML", "Storm   One"), (4, "KML", "cells_2")]
    none = spark.createDataFrame([], "file_name string, fetched_at timestamp, body string")
    with pytest.raises(ValueError):
        A.list_aois(none, kml.where(F.lit(False)))
