"""Loading the input layers.

Every layer is a Parquet table under one root folder. Geometry-bearing
layers carry ``geometry``, ``geom_type`` and top-level bounds
``xmin, ymin, xmax, ymax`` so that box predicates prune row groups at the
scan. Building footprints and roof features are stored in EPSG:3857
(metres); parcels and ground features in EPSG:4326 (degrees).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GEOMETRY_LAYERS = ("structures", "parcels", "roof_features", "ground_features")
METRE_LAYERS = ("structures", "roof_features")
DEGREE_LAYERS = ("parcels", "ground_features")

# State bounding boxes (lon min, lat min, lon max, lat max), in tie-break order.
STATE_BOXES = [
    ("NSW", 141.883391, -36.120228, 153.636795, -28.165654),
    ("VIC", 141.988271, -38.634372, 146.987789, -34.119868),
    ("QLD", 145.596151, -28.574471, 153.551443, -16.723084),
    ("WA", 115.582252, -33.4476, 116.320862, -31.485581),
    ("SA", 137.501566, -35.588245, 140.800519, -32.465986),
    ("ACT", 148.973766, -35.480152, 149.231645, -35.139768),
    ("TAS", 145.653797, -43.105749, 147.534922, -40.954031),
    ("NT", 130.818874, -12.629241, 131.177811, -12.349308),
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table by name from ``root``."""
    return spark.read.parquet(table_path(root, name))


def state_boxes(spark: SparkSession) -> DataFrame:
    """The eight state boxes with their tie-break order."""
    rows = [(i, r, x0, y0, x1, y1) for i, (r, x0, y0, x1, y1) in enumerate(STATE_BOXES)]
    return spark.createDataFrame(
        rows, "region_order int, region string, xmin double, ymin double, xmax double, ymax double"
    )


def box_meets(df: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Rows whose stored bounds meet a box (touching counts); pushed to the scan."""
    return df.where(
        (F.col("xmax") >= F.lit(xmin))
        & (F.col("xmin") <= F.lit(xmax))
        & (F.col("ymax") >= F.lit(ymin))
        & (F.col("ymin") <= F.lit(ymax))
    )
