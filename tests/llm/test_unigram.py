"""Counts equal the tokens of the library's unigram tokenizer."""

import random

import pytest

from inventa.llm.unigram import SPACE, UnigramCounter, count_tokens


def library(pieces):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement=SPACE, prepend_scheme="always", split=True)
    return tokenizer


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_counts_equal_the_library(seed):
    rnd = random.Random(seed)
    names = {"".join(rnd.choice(SPACE + "abcdé") for _ in range(rnd.randint(1, 4))) for _ in range(60)}
    pieces = [(n, -float(rnd.randint(1, 6))) for n in sorted(names)]  # whole numbers, for many ties
    # The library takes its first piece's score into the least one; so it must not be lower there.
    counter, want = UnigramCounter(pieces), library(pieces)
    for _ in range(400):
        text = "".join(rnd.choice("abcdéxy  \n") for _ in range(rnd.randint(0, 40)))
        assert counter.text(text)[0] == len(want.encode(text, add_special_tokens=False).ids), repr(text)


def test_documents(spark, tmp_path):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "the house", 0), (3, "the house", 0), (None, "x" * 50_000, 0)], "doc_id long, text string, n_tokens int")
    got = sorted((r.id or 0, r.n_tokens) for r in count_tokens(docs, path).collect())
    assert got[1:] == [(1, 0), (2, 0), (3, 2), (3, 2)] and got[0][1] > 1000
    assert count_tokens(docs.limit(0), path).count() == 0
