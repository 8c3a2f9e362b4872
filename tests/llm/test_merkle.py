"""Merkle proofs against a tree built in plain Python. The rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from inventa.llm.merkle import folded, merkle_proofs, proof_digest, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for each node the digests left and right of it on every level."""
    proofs, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for p in spans[i]:
                    proofs[p].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, spans = [digest(*(nodes[j] for j in run)) for run in runs], [sum((spans[j] for j in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [2, 10])
def test_equals_a_plain_tree(spark, levels):
    groups = {None: 1, "": 2, "de": 3, "en": 41, "fr": 16, "é": 17}
    rows = [(100 * g + i * 7 % n, lang, None if i == 1 else f"text é {i}") for g, (lang, n) in enumerate(groups.items()) for i in range(n)]
    rows += [(None, "en", "no id"), (405, "en", "again"), (405, "en", "again"), (405, "en", "other")]
    docs = spark.createDataFrame(rows, "id long, grp string, kept string").repartition(5)
    got = merkle_proofs(docs.withColumns({"leaf": row_digest("id", "kept"), "changed": F.lit("changed")}), levels)
    got = got.withColumns({"folded": folded("leaf", "proof"), "wrong": folded("changed", "proof"), "digest": proof_digest("proof")}).collect()

    want, subroots = {}, []
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(((i is not None, i or 0, leaf(i, t)) for i, g, t in rows if g == lang))
        subroots.append((lang, own, *tree([n for *_, n in own])))
    root, above = tree([s[2] for s in subroots])
    for (lang, own, subroot, proofs), upper in zip(subroots, above):
        for (*_, node), proof in zip(own, proofs):
            want.setdefault((lang, node), []).append((subroot, root, tuple(proof + upper)))
    found = {}
    for r in got:
        assert r.leaf == leaf(r.id, r.kept) and r.folded == root and r.wrong != root
        assert r.digest == digest(*(s.left + s.right for s in r.proof))
        found.setdefault((r.grp, r.leaf), []).append((r.subroot, r.root, tuple(map(tuple, r.proof))))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(7, None, "abc")], "id long, grp string, leaf string")
    row = merkle_proofs(one).withColumn("digest", proof_digest("proof")).first()
    assert (row.subroot, row.root, row.proof, row.digest) == ("abc", "abc", [], digest(""))
    assert merkle_proofs(one.limit(0)).count() == 0
