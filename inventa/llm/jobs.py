"""The operators applied to the tables of a folder, with production settings.

Every job takes the session and the folder and reads whole tables. Tokenizer files
come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.llm.alignment import align_documents
from inventa.llm.bpe import encode_documents
from inventa.llm.decontaminate import find_items
from inventa.llm.exact import exact_duplicates
from inventa.llm.licenses import scan_licenses
from inventa.llm.merkle import folded, merkle_proofs, proof_digest, row_digest
from inventa.llm.personal import CERTAIN, find_personal_data, fit_detector, made_up_examples
from inventa.llm.rules import fit_rules, score, with_statistics
from inventa.llm.sharding import shard_documents
from inventa.llm.simhash import near_duplicates
from inventa.llm.training_order import read_from, write_training_order
from inventa.llm.unigram import count_tokens
from inventa.session import work_dir
from inventa.sources.tables import read_table

SHARDS = 40
#: Labels that the quality rules are fitted on; if there are more, a hash chooses about as many.
FITTED_LABELS = 40_000


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by fingerprints of three-word shingles that differ in three bits at most."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def count_unigram_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or noticed in every document."""
    places = F.col("places")
    return scan_licenses(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "notice_labels")), ",").alias("labels"), "score")


def find_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of nearly equal bytes for every document; equal texts stay together."""
    found = shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return found.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def quality_rules(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Rules for ``labels.quality``, fitted without the held-out documents."""
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")).where("label IS NOT NULL").distinct()
    share = int(1_000_000 * min(1, FITTED_LABELS / max(1, known.count())))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    return fit_rules(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality."""
    docs = read_table(spark, folder, "documents")
    rows, name = with_statistics(docs.select("doc_id", "text"), "text")
    scored = rows.select("doc_id", held_out().alias("held_out"), score(quality_rules(docs, read_table(spark, folder, "labels")), name).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text but for white space."""
    return exact_duplicates(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("text_sha256")).alias("text_sha256"))


def order_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of fixed length in the order of training, read from the shards that were written."""
    shards = work_dir(spark, "shards")
    write_training_order(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), shards)
    return read_from(spark, shards).withColumnRenamed("ids", "doc_ids")


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    found = encode_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return found.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def locate_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as ``kind:start:end``; the digest covers what is certain."""
    found = find_personal_data(read_table(spark, folder, "documents"), fit_detector(made_up_examples(spark)))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    certain = F.filter("spans", lambda s: s.certain)
    counts = [F.size(F.filter(certain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(named(certain), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    found = align_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, by language, checked against the root. Some rows are
    changed by one character count before the check, which then has to fail."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), F.col("lang").alias("grp"), row_digest(*columns).alias("leaf"),
        row_digest(*columns[:3], changed, "text").alias("read"))
    checked = merkle_proofs(leaves).withColumn("folded_root", folded("read", "proof"))
    return checked.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
