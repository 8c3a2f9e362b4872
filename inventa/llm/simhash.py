"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit ``i`` is set if it is set in over half of the
hashes of a text's word shingles. Documents whose fingerprints differ in few
bits are linked, and linked documents form groups.

Only distinct fingerprints are compared. They are dealt into buckets that share
some blocks of their bits, so that every pair within the distance meets in one.
Inside a bucket a table holds each fingerprint's Hamming distances to fixed
reference fingerprints. Two of them can't be closer than any difference between
their rows of the table, which discards most pairs; the rest are compared bit by
bit. A bucket gives at most one link for each member, never all pairs, and one
with more members than a task should hold is compared in pairs of blocks, spread over tasks.

Nulls count as empty text, whose fingerprint is zero and is linked like any
other. Repeated rows and ids give one result row each. Null ids are kept, and
never name a group unless it has no other id. Other columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.llm.components import connected_components
from inventa.session import materialize, ship_package

HASH_SEED = 42
#: Reference fingerprints of the distance table.
PIVOTS = np.random.default_rng(11).integers(0, 1 << 64, 16, np.uint64)
#: Members of a bucket that one task compares; more are compared in blocks.
BUCKET_MEMBERS = 4096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text, unsigned. A-Z are lower-cased; words are split at
    white space of ASCII; a text of fewer words is one shingle."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = words[at:min(n, at + (1 << 16)) + shingle_words - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fp``, the fingerprint's bits as a long."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(batches):
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps)], ["id", "fp"])

    return narrow.mapInArrow(hashed, f"id {narrow.schema['id'].dataType.simpleString()}, fp long")


def _masks(fixed: int, max_bits: int) -> list[int]:
    """Bits to share, besides ``fixed``, so that any two fingerprints at most
    ``max_bits`` apart share all bits of one mask: two of ``max_bits + 2`` blocks."""
    free = [i for i in range(64) if not fixed >> i & 1]
    blocks = [sum(1 << int(i) for i in part) for part in np.array_split(free, max_bits + 2)]
    return [fixed | a | b for a, b in combinations(blocks, 2)]


def _dealt(batches, max_bits: int):
    """Each fingerprint in all its buckets; ``mask`` says which bits ``bucket`` holds."""
    for b in batches:
        fixed, fp = b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy().view(np.uint64)
        for f in np.unique(fixed):
            own = fp[fixed == f]
            for m in _masks(int(f), max_bits):
                m = np.uint64(m)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in (np.full(len(own), m), own & m, own)], ["mask", "bucket", "fp"])


def _links(fp: np.ndarray, group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the close fingerprints of each group. ``group`` is
    sorted; pairs are compared by their distance in the table, for all groups at once."""
    distances = np.bitwise_count(fp[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    root, links, apart = np.arange(len(fp)), [], 1
    at = np.arange(len(fp) - 1)
    while len(at := at[at + apart < len(fp)]) and len(at := at[group[at] == group[at + apart]]):
        near = at[np.abs(distances[at] - distances[at + apart]).max(1) <= max_bits]
        near = near[np.bitwise_count(fp[near] ^ fp[near + apart]) <= max_bits]
        for i in near[root[near] != root[near + apart]].tolist():
            a, b = i, i + apart
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + apart))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
        apart += 1
    return links


def _linked(batches, max_bits: int, members: int):
    """Links of sorted buckets as ``a`` and ``b``; of one with too many members,
    these with their ``mask``, to be compared in blocks. Holds one bucket at a time."""
    def rows(mask, a, b):
        return pa.RecordBatch.from_arrays([mask, pa.array(a), b], ["mask", "a", "b"])

    def again(part):
        return rows(pa.array(part[:, 0]), part[:, 2], pa.nulls(len(part), pa.int64()))

    held, full = np.zeros((0, 3), np.int64), None
    for batch in _with_end(batches):
        if batch:
            held = np.concatenate([held, np.column_stack([c.to_numpy() for c in batch.columns])])
        if full is not None:  # the rest of a bucket that is too large
            same = (held[:, :2] == full).all(1)
            yield again(held[same])
            held = held[~same]
        if not len(held):
            continue
        starts = np.append(0, np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(1)) + 1)
        end = int(starts[-1]) if batch else len(held)  # the last bucket may go on
        if len(held) - end > members:
            full, end = held[-1, :2].copy(), len(held)
        done, starts = held[:end], starts[starts < end]
        held = held[end:]
        sizes = np.diff(np.append(starts, end))
        group, size = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes, sizes)
        if (size > members).any():
            yield again(done[size > members])
        few = (size > 1) & (size <= members)
        fp = done[few, 2]
        if links := _links(fp.view(np.uint64), group[few], max_bits):
            i, j = np.array(links).T
            yield rows(pa.nulls(len(i), pa.int64()), fp[i], pa.array(fp[j]))


def _with_end(batches):
    """Each batch that has rows, then None."""
    yield from (b for b in batches if b.num_rows)
    yield None


def link_fingerprints(fps: DataFrame, max_bits: int = 3, bucket_members: int = BUCKET_MEMBERS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` which differ
    in at most ``max_bits`` bits, directly or over others."""
    ship_package(fps.sparkSession)
    dealt = fps.select(F.lit(0).cast("long").alias("mask"), "fp").mapInArrow(
        lambda b: _dealt(b, max_bits), "mask long, bucket long, fp long")
    out = _compared(dealt, max_bits, bucket_members)
    links, large = out.where("b IS NOT NULL").select("a", "b"), out.where("b IS NULL").selectExpr("mask", "a & mask AS bucket", "a AS fp")
    if large.isEmpty():
        return links
    # Any two blocks of a large bucket meet in one cell, which holds about as many members as a bucket may.
    blocks = large.groupBy("mask", "bucket").agg(F.ceil(2 * F.count("*") / bucket_members).alias("blocks"))
    cells = large.join(blocks, ["mask", "bucket"]).selectExpr(
        "xxhash64(mask, bucket) AS mask", "blocks", "pmod(xxhash64(fp), blocks) AS own", "explode(sequence(0L, blocks - 1)) AS other", "fp")
    cells = cells.selectExpr("mask", "least(own, other) * blocks + greatest(own, other) AS bucket", "fp")
    return links.union(_compared(cells, max_bits, 1 << 62).select("a", "b"))


def _compared(dealt: DataFrame, max_bits: int, members: int) -> DataFrame:
    sorted_ = dealt.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket", "fp")
    return materialize(sorted_.mapInArrow(lambda b: _linked(b, max_bits, members), "mask long, a long, b long"), "simhash-links")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id``, ``fp`` and ``component_id``, the smallest id among the documents that
    links of at most ``max_bits`` differing bits reach."""
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    distinct = materialize(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "simhash-distinct")
    roots = connected_components(link_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fp")
    linked = roots.join(distinct, "fp")
    groups = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("group_id")), "root").select("fp", "group_id")
    # Written out, so that Spark can split the rows of a hot fingerprint in the last join.
    named = materialize(distinct.join(groups, "fp", "left").select("fp", F.coalesce("group_id", "first_id").alias("component_id")),
                        "simhash-groups")
    return marked.join(named, "fp").select("id", "fp", "component_id")
