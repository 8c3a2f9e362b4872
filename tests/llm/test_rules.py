"""The rules tell held-out texts apart that differ in a simple way; the texts are made up."""

import random

import pytest

from inventa.llm.rules import fit_rules, score, with_statistics


def test_held_out_accuracy(spark):
    rnd = random.Random(3)
    good = lambda: " ".join("".join(rnd.choice("abcdefg") for _ in range(5)) for _ in range(rnd.randint(5, 60))) + "."
    bad = lambda: " ".join("".join(rnd.choice("ABCDEFG") for _ in range(5)) + "!!" for _ in range(rnd.randint(5, 60)))
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(600)] + [(900, None, None), (901, "", 3)]
    texts = spark.createDataFrame(rows, "statistics long, text string, label int")
    rules = fit_rules(texts.where("statistics < 400"))
    found, name = with_statistics(texts.where("statistics >= 400"), "text")
    got = found.select("statistics", "label", score(rules, name).alias("p")).collect()
    assert len(got) == 202 and all(0 <= r.p <= 1 for r in got)
    assert sum((r.p >= 0.5) == (r.label == 1) for r in got if r.label in (0, 1)) >= 196
    assert 1 < len(rules) < 40


@pytest.mark.parametrize("labels,least,most", [([], 0.5, 0.5), ([1, 1], 0.99, 1), ([0], 0, 0.01)])
def test_labels_of_one_kind(spark, labels, least, most):
    texts = spark.createDataFrame([("some text", x) for x in labels], "text string, label int")
    found, name = with_statistics(spark.createDataFrame([("a",), (None,)], "text string"), "text")
    assert all(least <= r.p <= most for r in found.select(score(fit_rules(texts), name).alias("p")).collect())
