"""A delivery that stops midway goes on where it stopped."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from inventa.plans import inventory as INV
from inventa.plans import jobs as J

NOW = dt.datetime(2025, 1, 1)


def _files(spark, out, ordinals):
    inv = spark.read.parquet(f"{out}/inventory").where(F.col("aoi_ordinal").isin(ordinals))
    return {r.file_path for r in inv.select("_metadata.file_path").distinct().collect()}


def test_inventory_of_chosen_aois(spark, small):
    profile = INV.DeliveryProfile(camera="a camera")
    some = J.run_extract_inventory(spark, small, regularize=False, ordinals=[2, 3], profile=profile)
    every = J.run_extract_inventory(spark, small, regularize=False).where("aoi_ordinal IN (2, 3)")
    ids = ["aoi_ordinal", "PEID"]
    assert sorted(map(tuple, some.select(ids).collect())) == sorted(map(tuple, every.select(ids).collect()))
    assert some.where("CAMERATECHNOLOGY <> 'a camera'").isEmpty()
    with pytest.raises(ValueError, match="outside"):
        J.run_extract_inventory(spark, small, ordinals=[0])


@pytest.mark.parametrize("absent", ["roof_features", "parcels"])
def test_layers_not_delivered_are_empty(spark, small, tmp_path, absent):
    for name in {"structures", "parcels", "roof_features", "catalog_files", "kml_files"} - {absent}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    inv = J.run_extract_inventory(spark, str(tmp_path), regularize=False)
    if absent == "parcels":  # a building without a parcel isn't delivered
        assert inv.count() == 0 and len(inv.columns) == 76
    else:
        assert inv.count() == J.run_inventory_core(spark, small).count() > 0
        assert inv.where("ROOFSOLAR <> 'NO SOLAR PANEL' OR ROOFWATERHEATER <> 'NO WATER HEATER'").isEmpty()
