"""Exact duplicates by Grace hash partitioning.

Texts are equal when they are the same after deleting white space. Each task
first folds the equal texts among its own rows, so a text with very many copies
travels once for each task at most. What is left is partitioned by its hash. A
task keeps its texts in a dict, an open-addressing table that compares complete
contents. If they outgrow the task's limit, whole parts of the hash range leave
the table for spill files in the shared folder and are partitioned again by
another hash, until every part fits.

Nulls count as empty text. Of equal texts the row with the most code points
stays, then the smallest id (a null id comes last), then any one row. Repeated
rows and ids give one result row each.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.session import materialize, ship_package

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of text that one task keeps at a time.
TABLE_BYTES = 96 << 20

#: One row for each distinct text of a task: what it stands for and which row is best so far.
_TEXT = ["text", "hash", "best_length", "best_id", "best_row", "copies"]


def _better(a: tuple, b: tuple) -> bool:
    """Whether (length, id, row) ``a`` stays rather than ``b``."""
    if a[0] != b[0]:
        return a[0] > b[0]
    if a[1] == b[1]:
        return a[2] < b[2]
    return b[1] is None or a[1] is not None and a[1] < b[1]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: str | None = None,
                     table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id`` (of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (binary, of the text without white
    space), and ``carry``, the column of ``docs`` named so, or null."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         (F.col(carry) if carry else F.lit(None).cast("string")).alias("carry"))
    kinds = {f.name: f.dataType.simpleString() for f in narrow.schema}
    texts = f"text binary, hash binary, best_length long, best_id {kinds['id']}, best_row long, copies long"
    folded = materialize(narrow.mapInArrow(
        lambda b: _fold(b, table_bytes), f"row long, id {kinds['id']}, carry {kinds['carry']}, first long, {texts}"), "texts")

    todo, found, level = folded.where("text IS NOT NULL").select("first", *_TEXT), None, 0
    while True:
        dealt = todo.repartition(F.xxhash64("hash", F.lit(level)))
        out = materialize(dealt.mapInArrow(
            lambda b, level=level: _match(b, table_bytes, level),
            f"first long, keep_id {kinds['id']}, keep_row long, group_size long, {texts}"), "equal-texts")
        done = out.where("text IS NULL").select("first", "keep_id", "keep_row", "group_size", "hash")
        found = done if found is None else found.union(done)
        todo, level = out.where("text IS NOT NULL").select("first", *_TEXT), level + 1
        if todo.isEmpty():
            break
    rows = folded.where("text IS NULL").select("row", "id", "carry", "first")
    return rows.join(found, "first").select(
        "id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("hash").alias("text_sha256"), "carry")


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _fold(batches, table_bytes: int):
    """Every row, with the first row of this task that has the same text, and
    each distinct text once for every ``table_bytes`` of them."""
    row = TaskContext.get().partitionId() << 33
    table: dict[bytes, list] = {}
    size, id_type, carry_type = 0, pa.int64(), pa.string()

    def flush():
        found = list(table.items())
        for at in range(0, len(found), 2000):
            part = found[at:at + 2000]
            n = len(part)
            yield _batch(row=pa.nulls(n, pa.int64()), id=pa.nulls(n, id_type), carry=pa.nulls(n, carry_type),
                         first=pa.array([e[0] for _, e in part]), text=pa.array([t for t, _ in part], pa.binary()),
                         hash=pa.array([hashlib.sha256(t).digest() for t, _ in part]),
                         best_length=pa.array([e[1][0] for _, e in part]), best_id=pa.array([e[1][1] for _, e in part], id_type),
                         best_row=pa.array([e[1][2] for _, e in part]), copies=pa.array([e[2] for _, e in part]))
        table.clear()

    for b in batches:
        id_type, carry_type, first, start = b.column(0).type, b.column(2).type, [], row
        for i, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            text, best = t.encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE), (len(t), i, row)
            entry = table.get(text)
            if entry is None:
                entry = table[text] = [row, best, 0]
                size += len(text) + 200
            elif _better(best, entry[1]):
                entry[1] = best
            entry[2] += 1
            first.append(entry[0])
            row += 1
        n = len(first)
        yield _batch(row=pa.array(range(start, row), pa.int64()), id=b.column(0), carry=b.column(2), first=pa.array(first, pa.int64()),
                     text=pa.nulls(n, pa.binary()), hash=pa.nulls(n, pa.binary()), best_length=pa.nulls(n, pa.int64()),
                     best_id=pa.nulls(n, id_type), best_row=pa.nulls(n, pa.int64()), copies=pa.nulls(n, pa.int64()))
        if size > table_bytes:
            yield from flush()
            size = 0
    yield from flush()


def _match(batches, table_bytes: int, level: int):
    """For each text its group; texts of parts that don't fit are passed on as they came."""
    parts: dict[int, dict[bytes, list]] = {}
    sizes: dict[int, int] = {}
    spilled: set[int] = set()
    id_type = pa.int64()

    def part_of(digest: bytes) -> int:
        return digest[8 + level % 24] >> 4

    def passed_on(rows: list[tuple]):
        for at in range(0, len(rows), 500):
            cols = list(zip(*rows[at:at + 500]))
            n = len(cols[0])
            yield _batch(first=pa.array(cols[0]), keep_id=pa.nulls(n, id_type), keep_row=pa.nulls(n, pa.int64()),
                         group_size=pa.nulls(n, pa.int64()), text=pa.array(cols[1], pa.binary()), hash=pa.array(cols[2]),
                         best_length=pa.array(cols[3]), best_id=pa.array(cols[4], id_type), best_row=pa.array(cols[5]), copies=pa.array(cols[6]))

    for b in batches:
        id_type, late = b.column(4).type, []
        for record in zip(*(c.to_pylist() for c in b.columns)):
            text, digest = record[1], record[2]
            p = part_of(digest)
            if p in spilled:
                late.append(record)
                continue
            table = parts.setdefault(p, {})
            if text not in table:
                sizes[p] = sizes.get(p, 0) + len(text) + 400
                table[text] = []
            table[text].append((record[0], *record[2:]))
            if sum(sizes.values()) > table_bytes and sum(map(len, parts.values())) > 1:
                p = max(sizes, key=sizes.get)
                spilled.add(p)
                del sizes[p]
                for t, rows in parts.pop(p).items():
                    yield from passed_on([(r[0], t, *r[1:]) for r in rows])
        yield from passed_on(late)
    for table in parts.values():
        out = []
        for rows in table.values():
            best = rows[0][2:5]
            for r in rows[1:]:
                best = r[2:5] if _better(r[2:5], best) else best
            copies = sum(r[5] for r in rows)
            out += [(r[0], best[1], best[2], copies, r[1]) for r in rows]
        for at in range(0, len(out), 10_000):
            cols = list(zip(*out[at:at + 10_000]))
            n = len(cols[0])
            yield _batch(first=pa.array(cols[0]), keep_id=pa.array(cols[1], id_type), keep_row=pa.array(cols[2]),
                         group_size=pa.array(cols[3]), text=pa.nulls(n, pa.binary()), hash=pa.array(cols[4]),
                         best_length=pa.nulls(n, pa.int64()), best_id=pa.nulls(n, id_type), best_row=pa.nulls(n, pa.int64()), copies=pa.nulls(n, pa.int64()))
