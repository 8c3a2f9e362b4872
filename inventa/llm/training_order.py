"""Token sequences of fixed length in a reproducible random order.

Texts are encoded and strung together, each followed by the end token, in the order
in which they stand in their files. This stream is cut into sequences of equal length,
so they are the same however Spark splits the files. A keyed permutation gives every
sequence its slot in the order of training: a Feistel network shuffles the numbers
below a power of four, and numbers that fall outside the count of sequences go through
it again.

Slots are cut into shards of equal length. Each shard is one binary file of records of
equal size, so a reader finds slot ``n`` by arithmetic and can go on from any slot.
:func:`write_training_order` writes them in a few parts, so that only a share of all
tokens is being shuffled at any time.

Nulls and empty texts give an end token only. The last sequence of the stream is filled
up with end tokens. An empty table gives no sequences. Rows that come from no file are
written to the shared folder first, and stand in that order.
"""

from __future__ import annotations

import uuid
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventa.llm.bpe import load_bpe, slices
from inventa.llm.rows import with_file_split
from inventa.session import dropping_shuffles, is_local_path, local_fs_path, materialize, ship_package

ROUNDS = 6
#: Bytes of a token in a record: a little-endian unsigned integer.
TOKEN_BYTES = 2
#: Sequences handed to Spark at a time.
BATCH = 1024
#: Parts in which shards are written; each shuffles its own tokens.
PARTS = 4


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of ``index``: a permutation of 0 to ``count - 1`` set by ``key``."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 64, ROUNDS, np.uint64)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(40)) & mask
        out[todo] = left << half | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def encode_stream(docs: DataFrame, tokenizer: str, end_token: str, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``tokens`` and their number ``n`` of every text, end token included, and where
    they stand: the file, its split and the task that read it, and ``at``, the tokens before
    them there."""
    rows, split = with_file_split(docs)
    narrow = rows.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         F.col(f"{split}.file").alias("file"), F.col(f"{split}.block").alias("block"))

    def encode(batches):
        bpe, part, before = load_bpe(tokenizer), TaskContext.get().partitionId(), Counter()
        if len(bpe.tokens) > 1 << 8 * TOKEN_BYTES:
            raise ValueError(f"token ids don't fit {TOKEN_BYTES} bytes")
        end = np.array([bpe.special[end_token]], "<u2").tobytes()
        for b in slices(batches):
            tokens = [np.frombuffer(bpe.encode(t), "<u4").astype("<u2").tobytes() + end for t in b.column(1).to_pylist()]
            counts, at = [len(t) // TOKEN_BYTES for t in tokens], []
            for where, n in zip(zip(b.column(2).to_pylist(), b.column(3).to_pylist()), counts):
                at.append(before[where])
                before[where] += n
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(2), b.column(3), pa.array([part] * len(at), pa.int32()), pa.array(at, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(tokens, pa.binary())], ["id", "file", "block", "part", "at", "n", "tokens"])

    return narrow.mapInArrow(encode, f"id {narrow.schema['id'].dataType.simpleString()}, file string, block long, part int, at long, n long, tokens binary")


def _placed_pieces(docs: DataFrame, tokenizer: str, key: int, length: int, shard_sequences: int, end_token: str,
                   id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """The pieces of all sequences, each from one text, with their ``shard`` and ``slot``, and the number of shards."""
    ship_package(docs.sparkSession)
    stream = materialize(encode_stream(docs, tokenizer, end_token, id_col, text_col), "token-stream")
    split = ["file", "block", "part"]
    counts = stream.groupBy(*split).agg(F.sum("n").alias("n"))
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)  # one row for each split of the input
    starts = materialize(counts.select(*split, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.col("n").alias("size")), "split-starts")
    total = -(-(starts.agg(F.sum("size")).first()[0] or 0) // length)

    @F.pandas_udf("long")
    def slot(sequence: pd.Series) -> pd.Series:
        return pd.Series(permute(sequence.to_numpy(), total, key))

    first, last = f"greatest(begin, s * {length})", f"least(begin + n, (s + 1) * {length})"
    cut = (f"inline(transform(sequence(begin div {length}, (begin + n - 1) div {length}), s -> struct(s AS sequence, {first} AS begin, "
           f"substring(tokens, int(({first} - begin) * {TOKEN_BYTES}) + 1, int(({last} - {first}) * {TOKEN_BYTES})) AS tokens)))")
    pieces = stream.join(starts.drop("size"), split).select("id", "n", "tokens", (F.col("start") + F.col("at")).alias("begin")).select("id", F.expr(cut))
    placed = pieces.withColumn("slot", slot("sequence")).withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int"))
    return placed, max(1, -(-total // shard_sequences))


def _dealt(placed: DataFrame, shards: range) -> DataFrame:
    """The pieces of some shards, one partition for each, in the order in which sequences hold them."""
    chosen = placed.where(F.col("shard").between(shards.start, shards.stop - 1))
    dealt = chosen.repartitionById(len(shards), F.col("shard") - shards.start).sortWithinPartitions("slot", "begin")
    return dealt.select("shard", "slot", "tokens", "id")


def training_order(docs: DataFrame, tokenizer: str, key: int = 1, length: int = 2048, shard_sequences: int = 16_384,
                   end_token: str = "<|endoftext|>", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All sequences as ``shard``, ``slot``, ``tokens`` (``length`` little-endian unsigned
    16-bit integers) and ``ids`` of the documents in them. One partition holds each shard,
    in the order of its slots."""
    placed, shards = _placed_pieces(docs, tokenizer, key, length, shard_sequences, end_token, id_col, text_col)
    pieces = _dealt(placed, range(shards))
    return pieces.mapInArrow(_joiner(tokenizer, end_token, length), f"shard int, slot long, tokens binary, ids array<{_id_type(pieces)}>")


def _id_type(pieces: DataFrame) -> str:
    return pieces.schema["id"].dataType.simpleString()


def _joiner(tokenizer: str, end_token: str, length: int):
    """Makes batches of sequences from those of their pieces, which follow one another."""

    def join(batches):
        end = np.array([load_bpe(tokenizer).special[end_token]], "<u2").tobytes()
        done: list[tuple] = []
        held, tokens, ids, id_type = None, [], [], None

        def record(tokens):
            whole = b"".join(tokens)
            return whole + end * (length - len(whole) // TOKEN_BYTES)  # only the end of the stream is short

        def batch():
            shards, slots, records, owners = zip(*done)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(slots, pa.int64()), pa.array(records, pa.binary()),
                                               pa.array(owners, pa.list_(id_type))], ["shard", "slot", "tokens", "ids"])

        for b in batches:
            id_type = b.column(3).type
            for shard, slot, piece, i in zip(*(c.to_pylist() for c in b.columns)):
                if held != (shard, slot):
                    if held:
                        done.append((*held, record(tokens), ids))
                    held, tokens, ids = (shard, slot), [], []
                    if len(done) >= BATCH:
                        yield batch()
                tokens.append(piece)
                ids.append(i)
        if held:
            done.append((*held, record(tokens), ids))
            yield batch()

    return join


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the folder's path there."""
    return (fs.LocalFileSystem(), local_fs_path(folder)) if is_local_path(folder) else fs.FileSystem.from_uri(folder)


def _shard_file(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:08d}.bin"


def _writer(folder: str):
    """Writes batches of sequences, all of one shard, to its file, and leaves their index. The file
    gets its name once it is whole, so tasks that were lost or run twice leave no half-written shard."""

    def write(batches):
        store, path = _files(folder)
        out, part, shard = None, f"{path}/.part-{uuid.uuid4().hex}", None
        for b in batches:
            if not b.num_rows:
                continue
            if out is None:
                out, shard = store.open_output_stream(part), b.column(0)[0].as_py()
            out.write(b"".join(b.column(2).to_pylist()))
            yield b.select(["shard", "slot", "ids"])
        if out is not None:
            out.close()
            store.move(part, _shard_file(path, shard))

    return write


def _create(folder: str) -> None:
    store, path = _files(folder)
    store.create_dir(path, recursive=True)


def write_shards(ordered: DataFrame, folder: str) -> None:
    """Each shard of :func:`training_order` as one file of records of equal size, and beside them
    an ``index`` of the documents in each slot."""
    _create(folder)
    ids = ordered.schema["ids"].dataType.simpleString()
    ordered.mapInArrow(_writer(folder), f"shard int, slot long, ids {ids}").write.parquet(f"{folder}/index")


def write_training_order(docs: DataFrame, tokenizer: str, folder: str, key: int = 1, length: int = 2048, shard_sequences: int = 16_384,
                         end_token: str = "<|endoftext|>", id_col: str = "doc_id", text_col: str = "text", parts: int = PARTS) -> None:
    """The files that :func:`write_shards` makes of :func:`training_order`, written in ``parts``.
    Texts are encoded once; the shuffle files of each part are dropped before the next one.
    Sequences are written by the tasks that put them together, and don't return to Spark."""
    _create(folder)
    join, write = _joiner(tokenizer, end_token, length), _writer(folder)
    with dropping_shuffles(docs.sparkSession):
        placed, shards = _placed_pieces(docs, tokenizer, key, length, shard_sequences, end_token, id_col, text_col)
        step = -(-shards // parts)
        for first in range(0, shards, step):
            pieces = _dealt(placed, range(first, min(first + step, shards)))
            index = pieces.mapInArrow(lambda batches: write(join(batches)), f"shard int, slot long, ids array<{_id_type(pieces)}>")
            index.write.mode("append" if first else "errorifexists").parquet(f"{folder}/index")


def read_from(spark: SparkSession, folder: str, slot: int = 0, length: int = 2048, shard_sequences: int = 16_384) -> DataFrame:
    """The sequences from ``slot`` on, in order, one partition for each shard. Earlier shards
    aren't opened, and the first one is read from that slot's place on."""
    ship_package(spark)
    index, stride, first = spark.read.parquet(f"{folder}/index").where(F.col("slot") >= slot), length * TOKEN_BYTES, slot // shard_sequences
    last = index.agg(F.max("shard")).first()[0]
    shards = 1 if last is None else last - first + 1
    dealt = index.repartitionById(shards, F.col("shard") - first).sortWithinPartitions("slot")

    def read(batches):
        store, path = _files(folder)
        file = None
        for b in batches:
            if not b.num_rows:
                continue
            if file is None:
                file = store.open_input_file(_shard_file(path, b.column(0)[0].as_py()))
                file.seek(b.column(1)[0].as_py() % shard_sequences * stride)
            records = [file.read(stride) for _ in range(b.num_rows)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(records, pa.binary()), b.column(2)], ["shard", "slot", "tokens", "ids"])

    return dealt.select("shard", "slot", "ids").mapInArrow(read, f"shard int, slot long, tokens binary, ids {index.schema['ids'].dataType.simpleString()}")
