"""Cleaning and encoding a corpus of documents, stage by stage.

Each stage is a function of the session, the documents and the folder with the
other tables. :func:`run` writes what a stage returns to the shared folder and
reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.llm.bpe import encode_documents
from inventa.llm.decontaminate import find_items
from inventa.llm.exact import exact_duplicates
from inventa.llm.jobs import quality_rules, tokenizer_file
from inventa.llm.rows import with_row_key
from inventa.llm.rules import score, with_statistics
from inventa.llm.simhash import near_duplicates
from inventa.session import materialize
from inventa.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules find more likely good than bad."""
    rules = quality_rules(docs, read_table(spark, sf_dir, "labels"))
    rows, name = with_statistics(docs, "text")
    return rows.where(score(rules, name) >= 0.5).drop(name)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of all with the same text but for white space."""
    rows, key = with_row_key(docs)
    gone = exact_duplicates(rows, carry=key).where("NOT kept").select(F.col("carry").alias(key))
    return rows.join(gone, key, "left_anti").drop(key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    rows, key = with_row_key(docs)
    ids = rows.select(F.struct("doc_id", key).alias("id"), "text")
    gone = near_duplicates(ids, id_col="id").where("id <> component_id").select(F.col(f"id.{key}").alias(key))
    return rows.join(gone, key, "left_anti").drop(key)


def drop_leaked_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    rows, key = with_row_key(docs)
    gone = find_items(rows, read_table(spark, sf_dir, "benchmark"), id_col=key).select(F.col("id").alias(key)).distinct()
    return rows.join(gone, key, "left_anti").drop(key)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json")).select(F.col("id").alias("doc_id"), "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_items),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents that pass all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
