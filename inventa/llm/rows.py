"""Telling rows apart that have the same values."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventa.session import materialize


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__`` ... that isn't a column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def with_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with one more column, and its name: where the row stands in its file.
    It is the same whenever and wherever the files are read again. Rows that come
    from no file are written to the shared folder first."""
    name = unused_name(df, "row_key")
    key: Column = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    try:
        return df.withColumn(name, key), name
    except AnalysisException:
        return materialize(df, "rows").withColumn(name, key), name


def with_file_split(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with one more column, and its name: the ``file`` of the row, and the ``block`` at
    which the split begins that Spark read it from. Splits in this order hold the rows of all
    files in theirs. Rows that come from no file are written to the shared folder first."""
    name = unused_name(df, "file_split")
    split: Column = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    try:
        return df.withColumn(name, split), name
    except AnalysisException:
        return materialize(df, "rows").withColumn(name, split), name
