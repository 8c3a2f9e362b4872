"""Byte-level BPE encoding and decoding that reuses the encodings of shared text.

Documents are cut into content-defined chunks: a rolling hash over the last 16
bytes decides where a chunk ends, so equal passages give equal chunks wherever
they stand. Documents with the same smallest chunk hash are placed in the same
tasks, where each distinct chunk is encoded once. A cut may split a word; the
join is then repaired by encoding again from the last word start before the cut
to the first one after it, going on into further chunks until there is one.
A space after a visible character always starts a new word of the byte-level
split pattern, so from there on both encodings agree exactly and the result is
that of encoding the whole text at once.

Nulls count as empty text, which has no tokens. Repeated rows and ids give one
result row each. Other columns of the input are ignored.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.session import ship_package

#: The split pattern of byte-level BPE: contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rows of output handed to Spark at a time, in bytes of text.
SLICE_BYTES = 4 << 20

#: White space of the split pattern, in runs longer than its matcher can step back over.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")

_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBPE:
    """A byte-level BPE vocabulary from a ``tokenizers`` JSON file. Ids travel as
    little-endian unsigned 32-bit integers in ``bytes``."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, names = spec["model"], _byte_names()
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        if any(model["vocab"][m.replace(" ", "")] != 256 + i for i, m in enumerate(merges)):
            raise ValueError(f"{path}: token ids don't follow the order of the merges")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(names[c] for c in t): i for t, i in model["vocab"].items() if t not in self.special}
        self.core = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece = tiktoken.Encoding("one_piece", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (1 + max([*ranks.values(), *self.special.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def segments(self, text: str) -> list[str]:
        """Special tokens at odd places, the text between them at even ones."""
        return self._special.split(text) if self._special else [text]

    def encode_segment(self, text: str) -> bytes:
        """Text without special tokens."""
        ids, at = array("I"), 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last one goes with the word after it
            ids.extend(self.core.encode_ordinary(text[at:run.start()]))
            ids.extend(self.piece.encode_ordinary(text[run.start():end]))
            at = end
        ids.extend(self.core.encode_ordinary(text[at:]))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(np.array([self.special[s]], "<u4").tobytes() if i % 2 else self.encode_segment(s)
                        for i, s in enumerate(self.segments(text)))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBPE:
    """The vocabulary, read once in each Python process."""
    return ByteBPE(path)


_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def chunk_text(text: str, mean_bytes: int = 1024) -> tuple[list[str], int]:
    """The content-defined chunks of a text and their smallest hash. A chunk ends
    where the rolling hash has as many low zero bits as ``mean_bytes`` asks for."""
    data = text.encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, np.uint8)
    if not len(raw):
        return [], 0
    h = _GEAR[raw]
    for s in (1, 2, 4, 8):
        h[s:] = h[s:] + (h[:-s] << np.uint32(s))
    at = np.flatnonzero((h >> np.uint32(8)) & np.uint32(mean_bytes - 1) == 0)
    cuts = at + 1
    for _ in range(3):  # on to the start of a character
        inside = cuts < len(raw)
        inside[inside] = (raw[cuts[inside]] & 0xC0) == 0x80
        cuts = cuts + inside
    cuts = [0, *sorted({int(c) for c in cuts} - {len(raw)}), len(raw)]
    chunks = [data[a:b].decode("utf-8", "surrogatepass") for a, b in zip(cuts, cuts[1:])]
    return chunks, int(h[at].min()) if len(at) else int(h[-1])


class ChunkEncoder:
    """Encodes texts from chunks, each distinct chunk once while it is remembered."""

    def __init__(self, bpe: ByteBPE, mean_bytes: int = 1024, limit_bytes: int = 48 << 20):
        self.bpe, self.mean, self.limit = bpe, mean_bytes, limit_bytes
        self.known: dict[str, tuple[str, bytes, str] | None] = {}
        self.size = self.encoded = 0

    def chunk(self, text: str) -> tuple[str, bytes, str] | None:
        """The text before the first word start, the tokens from there to the last
        word start, the text after it; None if the chunk has no word start."""
        if text in self.known:
            return self.known[text]
        first = _WORD_START.search(text)
        found = None
        if first:
            last = text.rfind(" ")
            while not (text[last - 1:last].strip() and text[last + 1:last + 2].strip()):
                last = text.rfind(" ", 0, last)
            found = text[:first.start()], self.bpe.encode_segment(text[first.start():last]), text[last:]
        if self.size > self.limit:
            self.known.clear()
            self.size = 0
        self.known[text] = found
        self.size += 300 + 2 * len(text) + (len(found[1]) if found else 0)
        self.encoded += 1
        return found

    def encode(self, text: str) -> bytes:
        out = []
        for i, segment in enumerate(self.bpe.segments(text)):
            if i % 2:
                out.append(np.array([self.bpe.special[segment]], "<u4").tobytes())
                continue
            seam: list[str] = []
            for part in chunk_text(segment, self.mean)[0]:
                found = self.chunk(part)
                if found is None:
                    seam.append(part)
                    continue
                head, body, tail = found
                out += self.bpe.encode_segment("".join([*seam, head])), body
                seam = [tail]
            out.append(self.bpe.encode_segment("".join(seam)))
        return b"".join(out)


def slices(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of the text column."""
    for batch in batches:
        step = max(1, int(SLICE_BYTES * batch.num_rows / max(1, batch.column(text).nbytes)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     mean_chunk_bytes: int = 1024) -> DataFrame:
    """Token ids of every text and the text decoded from them.

    Returns ``id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``. ``tokenizer`` is the path of a byte-level BPE
    file in the format of the ``tokenizers`` library, readable on every worker.
    """
    if mean_chunk_bytes & (mean_chunk_bytes - 1):
        raise ValueError("mean_chunk_bytes must be a power of two")
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()

    def place(batches):
        for b in slices(batches):
            near = [chunk_text(t, mean_chunk_bytes)[1] for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(near, pa.int64())], ["id", "text", "near"])

    def encode(batches):
        bpe = load_bpe(tokenizer)
        chunks = ChunkEncoder(bpe, mean_chunk_bytes)
        for b in slices(batches):
            ids = [chunks.encode(t) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([bpe.decode(i) for i in ids], pa.string())], ["id", "n_tokens", "ids", "decoded"])

    placed = narrow.mapInArrow(place, f"id {id_type}, text string, near long")
    # Spark splits partitions that a hot chunk makes too large; each part encodes it once.
    spread = docs.sparkSession.sql("SELECT /*+ REBALANCE(near) */ * FROM {placed}", placed=placed)
    return spread.mapInArrow(encode, f"id {id_type}, n_tokens long, ids binary, decoded string")
