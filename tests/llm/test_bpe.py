"""Chunked encoding equals the library's encoding of the whole text."""

import os
import random

import numpy as np
import pytest

from inventa.llm.bpe import ByteBPE, ChunkEncoder, chunk_text, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b", " ", "  ", "\n", "é", "the ", "ing ", "'s", "1", "23", "!", "\t", "<|endoftext|>", "<|endof", "日本",
         " ", " The", "\x1c", "\U0001f600", "xyz", "　"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def test_chunks_join_to_the_librarys_tokens(library):
    rnd, bpe = random.Random(5), ByteBPE(PATH)
    chunks = ChunkEncoder(bpe, mean_bytes=32, limit_bytes=100_000)
    for _ in range(1500):
        text = "".join(rnd.choice(PARTS) for _ in range(rnd.randint(0, 200)))
        want = library.encode(text, add_special_tokens=False).ids
        ids = chunks.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert bpe.decode(ids) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("space", [" ", "\n", "\t"])
def test_long_runs_of_white_space(library, space):
    chunks, run = ChunkEncoder(ByteBPE(PATH)), space * 2_000_000
    for text in (run, f"two words{run}and more"):
        want = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert chunks.encode(text) == chunks.bpe.encode(text) == want


def test_shared_passages_are_encoded_once():
    rnd = random.Random(6)
    shared = " ".join(str(rnd.random()) for _ in range(2000))
    chunks = ChunkEncoder(ByteBPE(PATH), mean_bytes=256)
    chunks.encode("one beginning " + shared)
    before = chunks.encoded
    chunks.encode("a different, longer beginning " + shared)
    assert before > 50 and chunks.encoded - before <= 3
    assert "".join(chunk_text(shared)[0]) == shared


def test_documents(spark, library):
    texts = [None, "", "A <|endoftext|> b", "word " * 30000, "same", "same", "x" * 20000]
    docs = spark.createDataFrame([(i or None, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, near string")
    got = {r.id or 0: r for r in encode_documents(docs, PATH).collect()}
    for i, t in enumerate(texts):
        want = library.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want and got[i].n_tokens == len(want)
        assert got[i].decoded == (t or "")
    assert encode_documents(docs.limit(0), PATH).count() == 0
