"""Sequences in training order hold every text once and can be read from any slot."""

import os
import time

import numpy as np
import pytest

from inventa.llm.bpe import ByteBPE
from inventa.llm.training_order import permute, read_from, training_order, write_shards, write_training_order

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 1000, 4097])
def test_permutation(count):
    slots = permute(np.arange(count), count, key=3)
    assert sorted(slots.tolist()) == list(range(count))
    assert count < 64 or slots.tolist() != permute(np.arange(count), count, key=4).tolist()


TEXTS = [f"text number {i} " * (i % 50) for i in range(200)] + ["", None, "a long one " * 9000, "", None]


def write_and_read(spark, docs, folder, slot=0):
    write_shards(training_order(docs, PATH, length=64, shard_sequences=100), folder)
    return read_from(spark, folder, slot, 64, 100).collect()


def test_round_trip_and_resume(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "s", "f") for i, t in enumerate(TEXTS)], "doc_id long, text string, slot string, file string").repartition(3, "doc_id")
    rows = write_and_read(spark, docs, str(tmp_path / "shards"))
    assert [r.slot for r in rows] == list(range(len(rows))) and {len(r.tokens) for r in rows} == {128}
    assert all(r.shard == r.slot // 100 for r in rows)
    sizes = [p.stat().st_size for p in sorted((tmp_path / "shards").glob("*.bin"))]
    assert sum(sizes) == 128 * len(rows) and set(sizes[:-1]) == {12800}
    for slot in (99, 250, len(rows) - 1, len(rows)):
        assert [tuple(r) for r in read_from(spark, str(tmp_path / "shards"), slot, 64, 100).collect()] == [tuple(r) for r in rows[slot:]]
    assert write_and_read(spark, docs.limit(0), str(tmp_path / "none")) == []


def test_order_is_that_of_the_files_however_they_are_split(spark, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").coalesce(1)
    docs.write.option("parquet.block.size", 2048).option("parquet.page.size.row.check.min", 5).option(
        "parquet.block.size.row.check.min", 5).parquet(str(tmp_path / "docs"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    for split in ("128m", "1500b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            found.append(write_and_read(spark, spark.read.parquet(str(tmp_path / "docs")), str(tmp_path / split)))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1]

    bpe = ByteBPE(PATH)  # the stream, put together in one piece
    end = bpe.special["<|endoftext|>"]
    stream = np.concatenate([np.append(np.frombuffer(bpe.encode(t or ""), "<u4"), end) for t in TEXTS])
    count = -(-len(stream) // 64)
    stream = np.append(stream, np.full(count * 64 - len(stream), end)).astype("<u2").reshape(count, 64)
    assert [r.tokens for r in found[0]] == [stream[i].tobytes() for i in np.argsort(permute(np.arange(count), count, key=1))]
    assert {i for r in found[0] for i in r.ids} == set(range(len(TEXTS)))


def shuffle_bytes(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).length() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_"))


def test_parts_give_the_same_shards_and_drop_their_shuffles(spark, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").coalesce(1)
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    whole = write_and_read(spark, docs, str(tmp_path / "whole"))
    files = {p.name: p.read_bytes() for p in (tmp_path / "whole").glob("*.bin")}
    for parts in (3, 100):
        folder, before = tmp_path / f"parts-{parts}", shuffle_bytes(spark)
        write_training_order(docs, PATH, str(folder), length=64, shard_sequences=100, parts=parts)
        until = time.time() + 20  # executors delete the files in the background
        while shuffle_bytes(spark) > before and time.time() < until:
            time.sleep(0.2)
        assert shuffle_bytes(spark) <= before
        assert {p.name: p.read_bytes() for p in folder.glob("*.bin")} == files and len(files) > 3
        assert read_from(spark, str(folder), 0, 64, 100).collect() == whole
