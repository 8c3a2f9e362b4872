"""Exact duplicates against a plain grouping, also when little memory forces spills."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from inventa.llm.exact import exact_duplicates


@pytest.mark.parametrize("table_bytes", [96 << 20, 3000])
def test_equals_plain_grouping(spark, table_bytes):
    rnd = random.Random(2)
    texts = ["", None, " \n", "a b", "ab", "a\tb ", "A b", "a b"] + ["%030d" % rnd.randrange(80) for _ in range(150)] + ["hot copy"] * 200
    rows = [(i, t and t.replace("0", "0 ", rnd.randrange(3)), f"r{i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(5, "doc_id")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).digest(), f"r{i}") for k, g in groups.items() for _, i in g}
    got = exact_duplicates(docs, carry="row", table_bytes=table_bytes).collect()
    assert len(got) == len(rows)
    assert {(r.id, r.keep_id, r.group_size, r.kept, bytes(r.text_sha256), r.carry) for r in got} == want


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(4, "x"), (4, "x"), (None, "x"), (None, "only"), (None, "only")], "doc_id long, text string")
    got = exact_duplicates(docs).collect()
    assert sorted((r.id or 0, r.keep_id or 0, r.group_size) for r in got) == [(0, 0, 2), (0, 0, 2), (0, 4, 3), (4, 4, 3), (4, 4, 3)]
    assert sum(r.kept for r in got) == 2
    assert exact_duplicates(docs.limit(0)).count() == 0
