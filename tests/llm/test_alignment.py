"""Aligned tokens against a plain comparison of byte ranges. Texts are made up."""

import hashlib
import os
import random
from collections import Counter
from functools import cache

from inventa.llm.alignment import align_documents

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@cache
def libraries():
    import sentencepiece
    import tokenizers

    a, b = tokenizers.Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    return a, b


def tokens(text):
    """Ids of both tokenizers with the bytes of each, by their libraries; none if the bytes differ."""
    a, b = libraries()
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    both = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids], [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    return both if text and all(b"".join(x for _, x in side) == (" " + text).encode() for side in both) else ([], [])


def plain(text):
    """The groups of ids, cut where tokens of both sides end."""
    sides, groups, ends = [list(s) for s in tokens(text or "")], [], []
    for side in sides:
        at = 0
        ends.append([at := at + len(x) for _, x in side])
    cuts = sorted(set(ends[0]) & set(ends[1]))
    for low, high in zip([0, *cuts], cuts):
        groups.append([[i for (i, _), e in zip(side, end) if low < e <= high] for side, end in zip(sides, ends)])
    return groups


def test_equals_comparing_byte_ranges(spark):
    rnd = random.Random(2)
    parts = ["the", " ", "  ", "\n", "é", "日本", "\U0001f600", "ing", "token", " alignment", "123", "<s>", "<|endoftext|>", "<0x41>", "Zq", "\t", "."]
    texts = [None, "", " ", "a▁b", "x" * 5000, "the end", "the end", "the " * 3000] + ["".join(rnd.choices(parts, k=rnd.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    got = {r.id: r for r in align_documents(docs, A, B).collect()}
    groups = [plain(t) for t in texts]
    links = [[(a, b) for g in own for a in g[0] for b in g[1]] for own in groups]
    count = Counter(pair for own in links for pair in set(own))
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    assert len(got) == len(texts) and not groups[3]
    for i, own in enumerate(groups):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        want = (i, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(links[i]), hashlib.sha256(text.encode()).hexdigest() if own else "",
                sum(count[p] == most[p[0]] for p in links[i]), sum(count[p] for p in links[i]))
        assert tuple(got[i]) == want, texts[i]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert align_documents(docs, A, B).count() == 0
