"""Leaked items against a comparison of every window with every item. Texts are random words."""

import random
import re
from collections import Counter

from inventa.llm.decontaminate import find_items


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def plain(docs, items, least=0.8):
    found = set()
    for d, text in docs:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for i, item in items:
            want = re.findall(r"[^\W_]+", (item or "").lower())
            b = shingles(want)
            for at in range(len(words) - 4) if b.keys() & shingles(words).keys() else ():
                a = shingles(words[at:at + len(want)])
                if sum((a & b).values()) >= least * sum((a | b).values()):
                    found.add((d, i))
                    break
    return found


def test_equals_comparing_everything(spark):
    rnd = random.Random(4)
    word = lambda: rnd.choice("ka lo mi nu re so ta vu".split()) + rnd.choice("b d f g".split())
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(rnd.randint(12, 50))) for i in range(25)] + [(90, "too short"), (91, None), (92, "a b a b a b a b a b a b")]
    docs = [(i, text(rnd.randint(0, 90))) for i in range(40)] + [(200, None), (201, ""), (202, "a b " * 40)]
    for i, item in items[:25]:
        changed = item.split()
        changed[-1] = "changed"
        docs += [(100 + i, f"{text(20)} {item.upper()}, {text(9)}"), (130 + i, f"{text(30)} {' '.join(changed)}"), (160 + i, item[:len(item) // 2])]
    got = find_items(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
                     spark.createDataFrame(items, "item_id long, text string"), scanned_shingles=400).collect()
    assert {(r.id, r.item_id) for r in got} == plain(docs, items)
    assert len(got) == len({(r.id, r.item_id) for r in got})


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert [tuple(r) for r in find_items(docs, items).collect()] == [(1, 1, 1.0, 0)]
    assert find_items(docs.limit(0), items).count() == 0 and find_items(docs, items.limit(0)).count() == 0


def test_finds_similar_texts_with_distant_fingerprints(spark):
    """Nine shingles of which one differs, chosen so that 19 or 20 bits of the fingerprints differ."""
    starts = {i: " ".join(f"w{12 * i + k}" for k in range(12)) for i in (3630, 4112, 4643, 5821, 6279, 6761)}
    docs = spark.createDataFrame([(i, f"{s} changed") for i, s in starts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{s} end") for i, s in starts.items()], "item_id long, text string")
    assert {(r.id, r.item_id, r.similarity) for r in find_items(docs, items).collect()} == {(i, i, 0.8) for i in starts}


def test_many_items_of_one_length_that_share_phrases(spark):
    """Every item begins with the same words, which stand in every document too; some documents hold an item."""
    rnd = random.Random(9)
    text = lambda n: " ".join(f"w{rnd.randrange(5000)}" for _ in range(n))
    phrase = "which of the following answers is right"
    items = [(i, f"{phrase} {text(23)}") for i in range(2000)]
    docs = [(i, f"{text(60)} {phrase} {text(40)}" + (f" {items[i][1]} {text(5)}" if i % 5 == 0 else "")) for i in range(2000)]
    got = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.id, r.item_id, r.similarity) for r in got} == {(i, i, 1.0) for i in range(0, 2000, 5)}
