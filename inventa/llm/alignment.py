"""Tokens of two tokenizers that cover the same text, and how often they meet.

Both tokenizers cut the same bytes. All tokens of both are sorted by where they
start, with a running maximum of where they end; a group ends where a start reaches
that maximum, so groups are the shortest stretches that both sides tile. Every token
of one side in a group is linked to every token of the other. How many documents link
a pair of token ids is counted over the whole corpus, and each document then learns
how common its links are.

Documents are aligned in blocks. A block reports each id pair once, with its number
of documents, so common pairs are added up before they are shuffled, and it gets back
one row for each of its pairs.

Null and empty texts have no tokens. Neither has a text that one of the tokenizers
doesn't keep byte for byte. Repeated rows and ids count and are returned one by one.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventa.llm.bpe import load_bpe, slices
from inventa.session import materialize, ship_package

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class PieceBPE:
    """A ``sentencepiece`` model and the bytes of its pieces."""

    def __init__(self, path: str):
        import sentencepiece

        self.core = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.core.get_piece_size())
        self.tokens = [bytes([int(p[3:5], 16)]) if self.core.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in zip(ids, map(self.core.id_to_piece, ids))]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceBPE:
    """The model, read once in each Python process."""
    return PieceBPE(path)


@lru_cache(maxsize=4)
def _table(load, path: str) -> tuple[np.ndarray, list[str]]:
    """The length of every token, and its id as text after each of the signs ``,;|``."""
    tokens = load(path).tokens
    if len(tokens) > 1 << 16:
        raise ValueError("token ids don't fit 16 bits")
    return np.array([len(t) for t in tokens], np.int64), [f"{sign}{i}" for i in range(len(tokens)) for sign in ",;|"]


def find_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A token and every B token, from where they end; each side starts at 0 and has no gaps."""
    starts = np.concatenate([np.append(0, a_ends[:-1])[:len(a_ends)], np.append(0, b_ends[:-1])[:len(b_ends)]])
    order = np.lexsort([starts])
    reached = np.maximum.accumulate(np.concatenate([a_ends, b_ends])[order])
    opens = np.append(True, starts[order][1:] >= reached[:-1])[:len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group[:len(a_ends)], group[len(a_ends):]


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group, and how often they stand in it."""
    keys, times = np.unique(group << 16 | ids, return_counts=True)
    return keys >> 16, keys & 0xFFFF, times


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


class Alignment:
    """The tokens of some texts, aligned: ``a`` and ``b`` hold one array of ids for each."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], a_lengths: np.ndarray, b_lengths: np.ndarray):
        n = len(a)
        self.n_a, self.n_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
        self.a, self.b = (np.concatenate([np.zeros(0, np.int64), *side]).astype(np.int64) for side in (a, b))
        self.a_group, self.b_group = find_groups(np.cumsum(a_lengths[self.a]), np.cumsum(b_lengths[self.b]))
        self.text = np.zeros(self.a_group[-1] + 1 if len(self.a) else 0, np.int64)
        self.text[self.a_group] = np.repeat(np.arange(n), self.n_a)  # both sides end with each text, so a group has one
        self.n_groups = np.bincount(self.text, minlength=n)
        links = np.bincount(self.a_group) * np.bincount(self.b_group)
        self.n_links = np.diff(np.append(0, np.cumsum(links))[np.append(0, np.cumsum(self.n_groups))])

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct linked pairs, as ``text``, ``pair`` (A id times 65,536 plus B id) and number of links."""
        group, a, times = _distinct(self.a_group, self.a)
        b_group, b, b_times = _distinct(self.b_group, self.b)
        first = np.searchsorted(b_group, group)
        partners = np.searchsorted(b_group, group, "right") - first
        left = np.repeat(np.arange(len(group)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - first, partners)
        keys, links = _summed(self.text[group[left]] << 32 | a[left] << 16 | b[right], times[left] * b_times[right])
        return keys >> 32, keys & 0xFFFFFFFF, links

    def written(self, a_names: list[str], b_names: list[str]) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        opens = lambda group: np.append(True, group[1:] != group[:-1])[:len(group)]
        order = np.argsort(np.concatenate([2 * self.a_group, 2 * self.b_group + 1]), kind="stable")
        codes = np.concatenate([3 * self.a + opens(self.a_group), 3 * self.b + 2 * opens(self.b_group)])[order].tolist()
        side_b = (order >= len(self.a)).tolist()
        names = [b_names[c] if s else a_names[c] for c, s in zip(codes, side_b)]
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(names[i:j])[1:] for i, j in zip([0, *ends], ends)]


def align_texts(texts: list[str | None], a_path: str, b_path: str) -> Alignment:
    bpe, pieces = load_bpe(a_path), load_pieces(b_path)
    a, b = [], []
    for text in texts:
        ids = pieces.core.encode(text) if text else []
        # Byte-level tokens always join to their text; pieces may not.
        same = ids and b"".join(map(pieces.tokens.__getitem__, ids)) == f" {text}".encode()
        a.append(np.frombuffer(bpe.encode_segment(f" {text}") if same else b"", "<u4"))
        b.append(np.array(ids if same else [], np.int64))
    return Alignment(a, b, _table(load_bpe, a_path)[0], _table(load_pieces, b_path)[0])


def align_documents(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``groups`` (a digest
    of the ids in each), ``n_best`` (links to the B token that most documents link with
    the A token) and ``count_sum`` (over all links, the documents that have the same).
    ``a_path`` is a byte-level BPE file, ``b_path`` a ``sentencepiece`` model that puts a
    space before the text; both must be readable on every worker."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()

    def align(batches):
        block = TaskContext.get().partitionId() << 32
        for b in slices(batches):
            found = align_texts(b.column(1).to_pylist(), a_path, b_path)
            text, pair, links = found.pairs()
            cuts = np.searchsorted(text, np.arange(b.num_rows + 1)).tolist()
            packed = [[x[i:j].astype("<u4").tobytes() for i, j in zip(cuts, cuts[1:])] for x in (pair, links)]
            groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.written(_table(load_bpe, a_path)[1], _table(load_pieces, b_path)[1])]
            pairs, n_docs = np.unique(pair, return_counts=True)
            rows = pa.table({"block": pa.array(np.full(b.num_rows, block)), "id": b.column(0), **{c: pa.array(getattr(found, c), pa.int64()) for c in _COUNTS},
                             "groups": pa.array(groups, pa.string()), "pairs": pa.array(packed[0], pa.binary()), "links": pa.array(packed[1], pa.binary())})
            counts = pa.table({"block": pa.array(np.full(len(pairs), block)), "pair": pa.array(pairs), "n_docs": pa.array(n_docs)})
            yield from pa.concat_tables([rows, counts], promote_options="default").select(names).combine_chunks().to_batches()
            block += 1

    kinds = {"block": "long", "id": id_type, **dict.fromkeys(_COUNTS, "long"), "groups": "string", "pairs": "binary", "links": "binary", "pair": "long", "n_docs": "long"}
    names = list(kinds)
    aligned = materialize(narrow.mapInArrow(align, ", ".join(f"{n} {k}" for n, k in kinds.items())), "aligned")

    seen = aligned.where("pair IS NOT NULL").select("block", "pair", "n_docs")
    counts = seen.groupBy("pair").agg(F.sum("n_docs").alias("n"))
    a = F.expr("shiftright(pair, 16)")
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(a)))  # at most one row for each B id
    known = seen.select(F.col("block").alias("of"), "pair").join(counts, "pair")

    def look_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        pair, n, best = (counts[c].to_numpy()[order] for c in ("pair", "n", "best"))
        n_best, count_sum = [], []
        for pairs, links in zip(rows["pairs"].to_pylist(), rows["links"].to_pylist()):
            at, links = np.searchsorted(pair, np.frombuffer(pairs, "<u4")), np.frombuffer(links, "<u4").astype(np.int64)
            n_best.append(int(links[best[at]].sum()))
            count_sum.append(int(links @ n[at]))
        return rows.select(["id", *_COUNTS, "groups"]).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    own = aligned.where("pair IS NULL").select("block", "id", *_COUNTS, "groups", "pairs", "links")
    return own.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        look_up, f"id {id_type}, {', '.join(f'{c} long' for c in _COUNTS)}, groups string, n_best long, count_sum long")
