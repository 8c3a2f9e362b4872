"""Shards: the least possible largest run, gapless slots, equal texts together."""

import random
from functools import lru_cache

from inventa.llm.sharding import cut_evenly, shard_documents


def least_largest(sizes, shards):
    @lru_cache(None)
    def best(at, left):
        if left == 1 or at == len(sizes):
            return sum(sizes[at:])
        return min(max(sum(sizes[at:end]), best(end, left - 1)) for end in range(at, len(sizes) + 1))

    return best(0, shards)


def test_cuts_are_optimal():
    rnd = random.Random(1)
    for _ in range(300):
        sizes, shards = [rnd.randint(1, 30) for _ in range(rnd.randint(0, 12))], rnd.randint(1, 5)
        cuts = cut_evenly(sizes, shards)
        ends = [0, *cuts, len(sizes)]
        assert len(cuts) == shards - 1 and ends == sorted(ends)
        assert max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:])) == least_largest(tuple(sizes), shards)


def test_documents_are_spread_evenly(spark):
    rnd = random.Random(2)
    rows = [(i, "t" * rnd.randint(0, 90) + str(i)) for i in range(900)] + [(1000 + i, "a hot text" * 20) for i in range(300)]
    rows += [(2000, None), (2001, ""), (None, "x"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, shard int")
    got = shard_documents(docs, 8).collect()
    assert len(got) == len(rows)
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r)
    assert sorted(shards) == list(range(8))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    texts = dict(rows)
    assert len({r.shard for r in got if (r.id or 0) >= 1000 and texts[r.id]}) == 1
    sizes = sorted(sum(r.size for r in s) for s in shards.values())
    assert sizes[-1] > 60_000 and sizes[-2] - sizes[0] < 400  # the hot text alone, the others alike
    assert shard_documents(docs.limit(0), 8).count() == 0
