"""Near-duplicate groups equal those of comparing every pair."""

import random

import numpy as np
import pytest
import xxhash

from inventa.llm.components import connected_components
from inventa.llm.simhash import fingerprint, link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c if c not in "\t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_groups(fps, max_bits=3):
    root = {f: f for f in fps}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in fps:
        for b in fps:
            if (a ^ b).bit_count() <= max_bits:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {f: top(f) for f in fps}


@pytest.mark.parametrize("text", ["", None, "  \n\t ", "One", "one two", "Ä B c", "a b c a b c a b c d", "x y z", "q " * 70000])
def test_fingerprint_follows_the_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("members", [4096, 20])
def test_links_connect_what_all_pairs_connect(spark, members):
    rnd = random.Random(3)
    centre, fps = rnd.getrandbits(64), {rnd.getrandbits(64) for _ in range(300)}
    for _ in range(400):  # a dense cloud, and chains that lead away from it
        f = centre
        for _ in range(rnd.randint(0, 7)):
            f ^= 1 << rnd.randrange(64)
        fps.add(f)
    signed = [(int(np.uint64(f).astype(np.int64)),) for f in fps]
    links = link_fingerprints(spark.createDataFrame(signed, "fp long"), bucket_members=members)
    got = {r.node % 2**64: r.root for r in connected_components(links).collect()}
    want = plain_groups(fps)
    sets = {}
    for f in fps:
        sets.setdefault(want[f], set()).add(got.get(f, f))
    assert all(len(s) == 1 for s in sets.values())
    assert len({next(iter(s)) for s in sets.values()}) == len(sets)


def test_groups_of_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base + " end", "x"), (9, base.upper(), None), (1, "quite another text here", "y"),
            (7, None, "y"), (6, "", "z"), (None, " \n", "z"), (1, "quite another text here", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = sorted((r.id is None, r.id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(False, 1, 1), (False, 1, 1), (False, 3, 3), (False, 5, 3), (False, 6, 6), (False, 7, 6), (False, 9, 3), (True, 0, 6)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (60, 61), (61, 60)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {60: 60, 61: 60}
