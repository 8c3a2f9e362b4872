"""Structured Streaming upserts of catalogue snapshots and parcel batches.

Both streams read a folder of Parquet files as they arrive and fold each
micro-batch into a keyed "latest wins" table (:mod:`inventa.sinks.tables`).
The winner rule is order-free, so a file that arrives after a newer one
changes nothing it lists older, and the table equals the batch job over
all files. Each micro-batch writes only its own folder, replaced if Spark
replays the batch after a failure; together with the query checkpoint a
restart neither loses nor doubles a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.sinks import tables as TB
from inventa.sources import batches as B
from inventa.sources import catalog as C

CATALOG_SCHEMA = "file_name string, fetched_at timestamp, body string"
BATCH_SCHEMA = (
    "batch_file string, row_no long, received_at timestamp, parcel_id string, latitude double, "
    "longitude double, image_date string, parcel_wkt string, features string"
)
CATALOG_ORDER = ("last_fetched", "file_name")
PARCEL_ORDER = ("received_at", "batch_file", "row_no")


def _run(stream: DataFrame, fn, checkpoint: str, files_per_trigger: int) -> None:
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_catalog(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Fold every snapshot file that has arrived in ``source`` into ``table``
    (keyed by collection), then stop. Call again to pick up later files."""
    src = spark.readStream.schema(CATALOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        TB.upsert_latest(spark, C.snapshot_listings(batch), table, key="collection", order=CATALOG_ORDER,
                         batch_id=batch_id, min_cols={"first_seen": "first_seen"})

    _run(src, upsert, checkpoint, files_per_trigger)


def read_catalog(spark: SparkSession, table: str) -> DataFrame:
    return TB.read_latest(spark, table, key="collection", order=CATALOG_ORDER, min_cols={"first_seen": "first_seen"})


def stream_parcel_batches(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_trigger: int = 1) -> None:
    """Fold every batch file that has arrived in ``source`` into the latest
    delivery per parcel under ``table``; bad rows go to ``table``'s
    ``_quarantine`` folder with their reason."""
    src = spark.readStream.schema(BATCH_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        checked = B.with_checks(batch)
        (B.quarantine(checked).write.mode("overwrite")
         .parquet(f"{table.rstrip('/')}_quarantine/batch={batch_id}"))
        good = checked.where(F.col("reason").isNull()).select(
            "parcel_id", "received_at", "batch_file", "row_no", "image_date", "latitude", "longitude", "parcel_wkt",
            B.feature_count().alias("n_features"))
        TB.upsert_latest(spark, good, table, key="parcel_id", order=PARCEL_ORDER, batch_id=batch_id)

    _run(src, upsert, checkpoint, files_per_trigger)


def read_parcel_state(spark: SparkSession, table: str, parcels: DataFrame) -> DataFrame:
    """Latest delivery per parcel with ``is_new`` against the parcel table."""
    latest = TB.read_latest(spark, table, key="parcel_id", order=PARCEL_ORDER)
    known = parcels.select("parcel_id").distinct().withColumn("_known", F.lit(True))
    return latest.join(known, "parcel_id", "left").select(
        "parcel_id", "batch_file", "row_no", "received_at", "n_features", F.col("_known").isNull().alias("is_new"))


def read_upserted_parcels(spark: SparkSession, table: str, parcels: DataFrame) -> DataFrame:
    """The parcel table with all deliveries that have arrived so far."""
    latest = TB.read_latest(spark, table, key="parcel_id", order=PARCEL_ORDER)
    return B.upsert_parcels(parcels, latest.withColumnRenamed("image_date", "image_date_text"))
