"""Routing AOIs to the state files that must be read.

The state boxes are a fixed list of eight. An AOI meets a box when their
closed areas share a point; AOIs that meet none can fall back to the state
whose box centre is nearest their centroid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.functions import geometry as G
from inventa.functions import udfs as U
from inventa.operators import spatial as S
from inventa.sources.tables import STATE_BOXES, state_boxes

ROUTE_CELL_DEG = 1.0


def route_regions(spark: SparkSession, aois: DataFrame) -> DataFrame:
    """One row per AOI and state box that the AOI polygon meets."""
    boxes = state_boxes(spark).withColumn("box", G.box_geometry("xmin", "ymin", "xmax", "ymax"))
    a = aois.select("aoi_ordinal", "geometry", "xmin", "ymin", "xmax", "ymax")
    pairs = S.box_pairs(a, boxes, ROUTE_CELL_DEG, broadcast_right=True, max_cells=None)
    hit = pairs.where(U.st_intersects(F.col("l_geometry"), F.col("r_box"), 0.0))
    return hit.select(F.col("l_aoi_ordinal").alias("aoi_ordinal"), F.col("r_region").alias("region"),
                      F.col("r_region_order").alias("region_order"))


def route_nearest_region(spark: SparkSession, aois: DataFrame) -> DataFrame:
    """For AOIs meeting no state box, the state whose box centre is nearest
    the AOI's area centroid (planar degrees); ties go to the earlier state."""
    routed = route_regions(spark, aois).select("aoi_ordinal").distinct()
    lost = aois.join(routed, "aoi_ordinal", "left_anti")
    c = G.centroid("geometry")
    centres = F.array(*[
        F.struct(F.lit(i).alias("o"), F.lit(r).alias("region"), F.lit((x0 + x1) / 2.0).alias("cx"), F.lit((y0 + y1) / 2.0).alias("cy"))
        for i, (r, x0, y0, x1, y1) in enumerate(STATE_BOXES)
    ])
    dists = F.transform(
        centres,
        lambda s: F.struct(
            F.sqrt((s.cx - F.col("_c.x")) * (s.cx - F.col("_c.x")) + (s.cy - F.col("_c.y")) * (s.cy - F.col("_c.y"))).alias("distance"),
            s.o.alias("o"),
            s.region.alias("region"),
        ),
    )
    best = F.array_min(dists)
    return lost.withColumn("_c", c).select("aoi_ordinal", best.region.alias("region"), best.distance.alias("distance"))
