"""Benchmark items that stand in documents.

Documents are searched for the five-word shingles of all items. Of every item a few
shingles, those that the fewest other items have, decide which documents it is compared
with: a text that shares 80 % of an item has at least one of them. So phrases that many
items have in common don't pair them with every document that uses such a phrase.

In those documents, windows of the item's length are cut out wherever a shingle of the
item stands at its place. Windows and items get SimHash fingerprints, and pairs that
differ in more bits than similar texts ever do are left out. The rest are verified
exactly: of all shingles of both, weighted by how often they occur, 80 % must be shared.

Words are runs of letters and digits in lower case. Nulls count as empty text.
Items of fewer than five words are too short to tell a leak by and never match.
Repeated rows and ids count once. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventa.llm.rows import with_row_key
from inventa.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprints of texts with that similarity differ in about 10 of 64 bits, and rarely in more than this.
MAX_BITS = 24
#: Shingles of items that one scan of the documents looks for; more take further scans.
SCANNED_SHINGLES = 100_000
#: Items up to this number are sent to all executors, which takes a few MB.
BROADCAST_ITEMS = 10_000


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _once(value: Column) -> Column:
    """``value`` from a generator, so that Spark doesn't compute it again wherever it is used."""
    return F.explode(F.array(value))


def _hash_at(words: str, i: str) -> str:
    return f"xxhash64({', '.join(f'{words}[{i} + {k}]' for k in range(SHINGLE_WORDS))})"


def _hashes(words: str) -> Column:
    return F.expr(f"transform(sequence(0, size({words}) - {SHINGLE_WORDS}), i -> {_hash_at(words, 'i')})")


def _fingerprint(hashes: str) -> Column:
    """Bit ``b`` is set if it is set in over half of the hashes."""
    ones = f"aggregate({hashes}, 0, (n, h) -> n + getbit(h, b))"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (f, b) -> f | shiftleft(IF(2 * {ones} > size({hashes}), 1L, 0L), b))")


def _shingles(words: str) -> str:
    return f"transform(sequence(1, size({words}) - {SHINGLE_WORDS - 1}), i -> concat_ws(' ', slice({words}, i, {SHINGLE_WORDS})))"


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", similarity: float = SIMILARITY, max_bits: int = MAX_BITS,
               scanned_shingles: int = SCANNED_SHINGLES) -> DataFrame:
    """One row for each document and item found in it: ``id``, ``item_id``, the
    best ``similarity`` and ``at``, the word where that window begins (from 0)."""
    known = items.select(F.col(item_id_col).alias("item_id"), _once(_words(item_text_col)).alias("item_words"))
    known = known.where(F.size("item_words") >= SHINGLE_WORDS).select("*", F.monotonically_increasing_id().alias("item"), _once(_hashes("item_words")).alias("hashes"))
    known = materialize(known.select("*", _fingerprint("hashes").alias("item_fp")), "items")
    few = known.count() <= BROADCAST_ITEMS
    sent = F.broadcast if few else lambda df: df

    shingles = known.select("item", F.size("hashes").alias("n"), F.posexplode("hashes").alias("offset", "hash"))
    distinct = shingles.select("hash").distinct()
    scans = -(-distinct.count() // scanned_shingles)
    rows, key = with_row_key(docs)
    rows = rows.select(F.col(key).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = rows.select("row", _once(_words("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    hits = words.select("row", F.lit(0).alias("i"), F.lit(0).cast("long").alias("hash")).limit(0)
    for scan in range(scans):
        wanted = ", ".join(f"{r.hash}L" for r in distinct.where(F.pmod("hash", F.lit(scans)) == scan).collect())
        at = F.expr(f"filter(sequence(0, size(words) - {SHINGLE_WORDS}), i -> {_hash_at('words', 'i')} IN ({wanted}))")
        hits = hits.union(words.select("row", "words", F.explode(at).alias("i")).select("row", "i", F.expr(_hash_at("words", "i")).alias("hash")))
    hits = materialize(hits, "shared-shingles")

    # A similar text lacks less than this share of an item's shingles, so it has one of any larger set.
    spread = shingles.join(shingles.groupBy("hash").agg(F.countDistinct("item").alias("items")), "hash")
    rank = F.row_number().over(Window.partitionBy("item").orderBy("items", "hash", "offset"))
    telling = spread.withColumn("rank", rank).where(F.col("rank") <= F.floor((1 - similarity) * F.col("n") + 1e-9) + 1).select("hash", "item").distinct()
    paired = hits.select("row", "hash").distinct().join(sent(telling), "hash").select("row", "item").distinct()
    placed = materialize(hits.join(paired, "row").join(sent(shingles), ["item", "hash"]).select(
        "row", "item", "n", "offset", F.greatest(F.col("i") - F.col("offset"), F.lit(0)).alias("at")), "placed-shingles")
    whole = placed.groupBy("row", "item", "n").agg(F.countDistinct("offset").alias("found")).where(F.col("found") >= similarity * F.col("n") - 1e-9)
    starts = placed.select("row", "item", "at").distinct().join(whole.select("row", "item"), ["row", "item"])
    starts = materialize(starts, "item-windows")  # its size is known then, so that few windows don't shuffle all texts

    windows = rows.join(starts, "row").select("*", _once(_words("text")).alias("words")).join(sent(known), "item").select(
        "row", "id", "item", "item_id", "at", "item_fp", "item_words", _once(F.expr("slice(words, at + 1, size(item_words))")).alias("window"))
    windows = windows.where(F.size("window") >= SHINGLE_WORDS).withColumn("own", _once(_hashes("window")))
    near = windows.where(F.bit_count(F.col("item_fp").bitwiseXOR(_fingerprint("own"))) <= max_bits)

    both = f"concat(transform({_shingles('window')}, s -> struct(s, 1 AS a, 0 AS b)), transform({_shingles('item_words')}, s -> struct(s, 0 AS a, 1 AS b)))"
    pair = ["row", "id", "item", "item_id", "at"]
    counts = near.select(*pair, F.explode(F.expr(both)).alias("s")).groupBy(*pair, "s.s").agg(F.sum("s.a").alias("a"), F.sum("s.b").alias("b"))
    scored = counts.groupBy(*pair).agg((F.sum(F.least("a", "b")) / F.sum(F.greatest("a", "b"))).alias("similarity"))
    best = scored.where(F.col("similarity") >= similarity).groupBy("id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("at")).alias("at"))).alias("best"))
    return best.select("id", "item_id", "best.similarity", (-F.col("best.at")).alias("at"))
