"""Where intermediate data may go, and that cached lists follow their files."""

import os
import shutil

import pytest

from inventa.operators.spatial import prefilter_aoi_boxes
from inventa.plans.inventory import load_aois
from inventa.session import new_local_folder, small_splits
from inventa.sources.layers import scan_regions


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[3,2,1024]", "k8s://https://host"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_local_folder(master)


def test_one_machine_gets_a_folder():
    assert os.path.isdir(new_local_folder("local[4]"))


def test_a_new_kml_file_is_seen_in_the_same_session(spark, small, tmp_path):
    shutil.copy(os.path.join(small, "catalog_files.parquet"), tmp_path)
    kml = spark.read.parquet(os.path.join(small, "kml_files.parquet"))
    kml.limit(0).write.parquet(str(tmp_path / "kml_files.parquet"))
    before = load_aois(spark, str(tmp_path)).count()
    kml.write.mode("append").parquet(str(tmp_path / "kml_files.parquet"))
    assert load_aois(spark, str(tmp_path)).count() > before


def test_an_absent_optional_layer_counts_as_empty(spark, small, tmp_path):
    shutil.copy(os.path.join(small, "structures.parquet"), tmp_path)
    got = {r.layer_table: r.n for r in scan_regions(spark, str(tmp_path), ["NSW"]).collect()}
    assert got.pop("structures") > 0 and got and not any(got.values())


def test_pushed_boxes_keep_polar_rows_and_prune_with_many_areas(spark):
    # Metres of rows at latitude 85.03 and at the equator, 100 degrees east.
    rows = spark.createDataFrame([(1, 0.0, 20007500.0), (2, 11131949.0, 0.0)], "id int, x double, y double")
    layer = rows.selectExpr("id", "x AS xmin", "x AS xmax", "y AS ymin", "y AS ymax", "CAST(NULL AS %s) AS geometry" % (
        "array<array<array<struct<x:double,y:double>>>>"))
    assert [r.id for r in prefilter_aoi_boxes(layer, [(-1.0, 84.0, 1.0, 86.0)], metres=True).collect()] == [1]
    boxes = [(float(i), -40.0, i + 0.1, -39.9) for i in range(70)] + [(-1.0, 84.0, 1.0, 86.0)]
    assert [r.id for r in prefilter_aoi_boxes(layer, boxes, metres=True).collect()] == [1]


def test_tables_are_read_in_several_splits_for_each_core(spark):
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    with small_splits(spark):
        assert int(spark.conf.get(name)) == 4 * spark.sparkContext.defaultParallelism
        with small_splits(spark):
            pass
        assert spark.conf.get(name, None) is not None
    assert spark.conf.get(name, None) == before
