"""The per-AOI building jobs agree with each other and with brute force."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from inventa.functions import geometry as G
from inventa.functions import udfs as U
from inventa.operators import parcels as P
from inventa.operators import spatial as S
from inventa.plans import inventory as INV
from inventa.plans import jobs as J
from inventa.sources.tables import read_table


@pytest.fixture(scope="module")
def layers(spark, small):
    return INV.aoi_layers(spark, small)


def test_dedup_keeps_largest_overlap_with_tie_rules(spark):
    rows = [
        (1, "b1", "p1", "NSW", "NSW", 0.2), (1, "b1", "p2", "NSW", "NSW", 0.5), (1, "b1", "p3", "NSW", "NSW", 0.5),
        (1, "b2", "p9", "QLD", "QLD", 0.0), (1, "b2", "p9", "NSW", "QLD", 0.0), (1, "b2", "p9", "NSW", "NSW", 0.0),
        (2, "b1", "p4", "NSW", "NSW", 0.1),
    ]
    pairs = spark.createDataFrame(
        rows, "aoi_ordinal long, structure_id string, parcel_id string, structure_region string, "
              "parcel_region string, overlap double").withColumn("share", F.col("overlap"))
    got = {(r.aoi_ordinal, r.structure_id): (r.parcel_id, r.structure_region, r.parcel_region, r.n_candidates)
           for r in P.dedup_best_parcel(pairs).collect()}
    assert got == {(1, "b1"): ("p2", "NSW", "NSW", 3), (1, "b2"): ("p9", "NSW", "NSW", 3),
                   (2, "b1"): ("p4", "NSW", "NSW", 1)}


def test_best_pairs_are_looked_up_without_shuffling_outlines(spark):
    rows = [(1, "b1", "p1", 0.2), (1, "b1", "p2", 0.5), (1, "b2", "p3", 0.0), (1, None, "p4", 0.1), (1, None, "p5", 0.3), (2, None, "p4", 0.1), (2, "b1", "p1", 0.4)]
    pairs = spark.createDataFrame(rows, "aoi_ordinal long, structure_id string, parcel_id string, share double").selectExpr(
        "*", "'NSW' AS structure_region", "'NSW' AS parcel_region", "share AS overlap", "concat('outline of ', parcel_id) AS parcel_geometry")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        best = P.best_pairs(pairs)
        plan = best._jdf.queryExecution().executedPlan().toString()
        got = {(r.aoi_ordinal, r.structure_id, r.parcel_id, r.parcel_geometry, r.n_candidates) for r in best.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan
    assert best.count() == 5 and got == {
        (1, "b1", "p2", "outline of p2", 2), (1, "b2", "p3", "outline of p3", 1), (1, None, "p5", "outline of p5", 2),
        (2, None, "p4", "outline of p4", 1), (2, "b1", "p1", "outline of p1", 1)}


def test_inventory_core_equals_brute_force(spark, small, layers):
    got = INV.inventory_core(layers)
    s, p = layers.structures, layers.parcels
    pairs = s.where(F.col("parcel_id").isNotNull()).alias("s").join(
        p.alias("p"), (F.col("s.aoi_ordinal") == F.col("p.aoi_ordinal")) & (F.col("s.parcel_id") == F.col("p.parcel_id")))
    pairs = pairs.select(
        "s.aoi_ordinal", "s.structure_id", "s.parcel_id", F.col("s.region").alias("sr"), F.col("p.region").alias("pr"),
        U.st_overlap_area(F.col("s.geometry"), F.col("p.geometry")).alias("ov"),
        (U.st_overlap_area(F.col("s.geometry"), F.col("p.geometry")) / G.area(F.col("s.geometry"))).alias("sh"))
    w = Window.partitionBy("aoi_ordinal", "structure_id").orderBy(
        F.desc(F.round("sh", 9)), "parcel_id", "sr", "pr")
    best = pairs.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    feats = layers.roof_features.where(F.col("layer").isin("solar_panels", "pool_heaters"))
    b = s.select("aoi_ordinal", "structure_id", "geometry").dropDuplicates(["aoi_ordinal", "structure_id"])
    hits = b.alias("b").join(feats.alias("f"), "aoi_ordinal").where(
        U.st_intersects(F.col("b.geometry"), F.col("f.geometry"), 1e-10))
    flags = hits.groupBy("aoi_ordinal", "structure_id").agg(
        F.bool_or(F.col("layer") == "solar_panels").alias("hs"), F.bool_or(F.col("layer") == "pool_heaters").alias("hh"))
    want = best.join(flags, ["aoi_ordinal", "structure_id"], "left").select(
        "aoi_ordinal", "structure_id", "parcel_id", "sr", "ov",
        F.coalesce("hs", F.lit(False)), F.coalesce("hh", F.lit(False)))
    g = sorted((r[0], r[1], r[2], r[3], round(r[4], 15), r[5], r[6]) for r in got.collect())
    e = sorted((r[0], r[1], r[2], r[3], round(r[4], 15), r[5], r[6]) for r in want.collect())
    assert g == e


def test_funnel_counts_are_consistent(spark, small, layers):
    f = {r.aoi_ordinal: r for r in INV.building_funnel(layers).collect()}
    n_in = {r.aoi_ordinal: r["count"] for r in layers.structures.groupBy("aoi_ordinal").count().collect()}
    kept = {r.aoi_ordinal: r["count"] for r in
            P.dedup_best_parcel(P.join_parcels(layers.structures, layers.parcels)).groupBy("aoi_ordinal").count().collect()}
    pairs = {r.aoi_ordinal: r["count"] for r in
             P.join_parcels(layers.structures, layers.parcels).groupBy("aoi_ordinal").count().collect()}
    assert set(f) == set(n_in)
    for a, r in f.items():
        assert r.n_in == n_in[a]
        assert r.n_kept == kept.get(a, 0)
        assert r.n_pairs == pairs.get(a, 0)
        assert r.n_duplicates == r.n_pairs - r.n_kept


def test_inventory_has_the_75_columns_and_one_row_per_building(spark, small):
    inv = J.run_extract_inventory(spark, small)
    cols = [c for c in inv.columns if c not in ("aoi_ordinal", "geometry")]
    assert len(cols) == 75 - 1 and inv.columns[-1] == "geometry"
    assert [n for n, _ in INV.INVENTORY_COLUMNS] == cols
    dup = inv.groupBy("aoi_ordinal", "PEID").count().where("count > 1").count()
    assert dup == 0
    bad = J.Q.check_contract(inv).where("n_violations > 0").collect()
    assert bad == [], bad


def test_check_unique_reports_no_surplus(spark, small):
    assert J.run_check_unique(spark, small).where("n_surplus != 0").count() == 0


def test_each_pair_is_kept_once_without_dedup(spark, layers):
    pairs = P.join_parcels(layers.structures, layers.parcels)
    repeated = pairs.groupBy("aoi_ordinal", "structure_id").count().where("count > 1")
    assert not repeated.isEmpty()
    rows = INV.inventory_rows(layers, dedup=False)
    assert rows.count() == pairs.count() and rows.where("has_solar IS NULL OR n_heater IS NULL").isEmpty()


def test_rows_near_an_area_are_counted_without_their_outlines(spark, small):
    boxes = S.aoi_box_list(INV.load_aois(spark, small))
    stored = read_table(spark, small, "structures")
    unknown = stored.withColumns({c: F.when(F.crc32("structure_id") % 2 == 0, F.col(c)) for c in S.BOUND_COLUMNS})
    expected = S.prefilter_aoi_boxes(stored, boxes, metres=True).count()
    assert S.near_bounds(stored, boxes, metres=True).count() == expected
    # Rows without bounds can't be left out before the exact test, but get theirs from the outline.
    found = S.near_bounds(unknown, boxes, metres=True)
    assert found.count() >= expected and found.where("xmin IS NULL").isEmpty()
    scans = [line for line in S.near_bounds(stored, boxes, metres=True)._jdf.queryExecution().simpleString().splitlines() if "ReadSchema" in line]
    assert any("geometry" not in line.split("ReadSchema")[1] for line in scans)
