"""Certain spans against a plain search, and chosen ones on examples of another seed. All personal data is made up."""

import random
import re

from pyspark.sql import functions as F

from inventa.llm.personal import Detector, find_personal_data, fit_detector, made_up_examples

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if passes(kind, m.group())]


def test_certain_spans_equal_a_plain_search(spark):
    rnd = random.Random(8)
    parts = ["a", "B.c", "@", "@x.y", ".", " ", "-", "+", "+4", "(", ")", "1", "23", "300", "1.2", "0007", "4111 1111 1111 1111", "é", "\U0001f600", "_d@e-f.gh", "\n"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 60))) for _ in range(1500)] + [None, "", "a@b.c_d@e.f", "+1 (017) 555-7713"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)] + [(3, "1.2.3.4", "n")] * 2, "doc_id long, text string, key string")
    got = find_personal_data(docs, Detector("0D", {})).collect()
    found = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in got if r.id != 3}
    assert found == {i: plain(t) for i, t in enumerate(texts) if i != 3} and sum(map(len, found.values())) > 500
    assert [("ip", 0, 7)] * 2 == [tuple(s[:3]) for r in got if r.id == 3 for s in r.spans if s.start == 0 and s.end == 7][:2] and sum(r.id == 3 for r in got) == 3


def test_long_texts(spark):
    """Each run of characters is tried once, whatever its length."""
    texts = ["1 " * 300_000, "x" * 600_000, "1.2." * 100_000, "a." * 200_000 + "@", "(" * 300_000, "+1" * 200_000, "a@b.c " * 50_000, "1:" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r.id: r.n for r in find_personal_data(docs, Detector("0D", {})).select("id", F.size("spans").alias("n")).collect()}
    assert got[6] == 50_000 and got[1] == got[4] == 0 and got[2] == 50_000


def test_held_out_accuracy(spark):
    detector = fit_detector(made_up_examples(spark))
    others = made_up_examples(spark, 3000, seed=2).withColumn("doc_id", F.monotonically_increasing_id()).cache()
    want = {r.doc_id: r for r in others.collect()}
    got = {r.id: r.spans for r in find_personal_data(others, detector).collect()}
    covered = lambda w, spans: any(s.kind == w.kind and s.start <= w.start and s.end >= w.end for s in spans)
    private = [covered(w, got[i]) for i, w in want.items() if w.kind]
    wrong = [any(not s.certain for s in got[i]) for i, w in want.items() if not w.kind]
    assert sum(private) > 0.9 * len(private) and sum(wrong) < 0.05 * len(wrong)
    for spans in got.values():
        chosen = sorted((s.start, s.end) for s in spans if not s.certain)
        assert all(a[1] <= b[0] for a, b in zip(chosen, chosen[1:]))


def test_no_examples_and_no_texts(spark):
    examples = made_up_examples(spark, 10).limit(0)
    assert fit_detector(examples) == Detector("0D", {})
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert find_personal_data(docs, Detector("0D", {})).count() == 0
