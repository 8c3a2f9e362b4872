"""Token counts of a unigram tokenizer without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass.
Dynamic programming over the ends of the matches carries only the best score and
the number of pieces on that path. Ties are settled as the tokenizer does: at
each end the piece that starts first wins unless a later one scores strictly
more; a character that no piece covers alone counts as unknown, and unknown
characters in a row are one token.

Nulls count as empty text, which has no tokens. Repeated rows and ids give one
result row each. Other columns of the input are ignored.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.session import ship_package

#: Stands for the space before a word.
SPACE = "▁"
#: How far below the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers.
REMEMBERED = 400_000
_NO_MATCH = (-1, (0, 0.0))


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and log-probabilities from a SentencePiece model file. Files that
    rank their pieces instead get Zipf's law: the n-th piece has a share of 1/n."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    found = [(model.id_to_piece(i), model.get_score(i)) for i in ids]
    if min(s for _, s in found) > 1 - len(found) // 2:
        return found
    total = math.log(sum(1 / (n + 1) for n in range(len(found))))
    return [(p, -math.log(1 - s) - total) for p, s in found]


class UnigramCounter:
    """Counts the tokens of words, texts and whole documents."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.found = ahocorasick.Automaton()
        for piece, score in pieces:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(s for _, s in pieces) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}

    def word(self, word: str) -> tuple[int, float]:
        """Pieces and score of the best way to split one word."""
        score, pieces, unknown = [0.0], [0], [False]  # at each end; whether the last piece is unknown
        matches = self.found.iter(word)  # by end, the longest first
        end, (length, value) = next(matches, _NO_MATCH)
        for at in range(len(word)):
            top, count, covered = -math.inf, 0, False
            while end == at:
                start = at + 1 - length
                if value + score[start] > top:
                    top, count = value + score[start], pieces[start] + 1
                covered = length == 1
                end, (length, value) = next(matches, _NO_MATCH)
            alone = not covered and self.unknown + score[at] > top
            if alone:
                top, count = self.unknown + score[at], pieces[at] + (not unknown[at])
            score.append(top)
            pieces.append(count)
            unknown.append(alone)
        return pieces[-1], score[-1]

    def text(self, text: str) -> tuple[int, float]:
        """Tokens and score of a text; every space starts a word."""
        if not text:
            return 0, 0.0
        text = text.replace(" ", SPACE)
        count, score = 0, 0.0
        for word in text.removeprefix(SPACE).split(SPACE):
            found = self.known.get(word)
            if found is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                found = self.word(SPACE + word)
                if len(word) <= 64:
                    self.known[word] = found
            count += found[0]
            score += found[1]
        return count, score


@lru_cache(maxsize=2)
def load_counter(path: str) -> UnigramCounter:
    """The vocabulary, read once in each Python process."""
    return UnigramCounter(read_pieces(path))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_tokens`` and ``log_probability`` of the best split of each whole
    text. ``vocabulary`` is the path of a SentencePiece model on every worker."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches):
        counter = load_counter(vocabulary)
        for b in batches:
            found = [counter.text(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([s for _, s in found], pa.float64())], ["id", "n_tokens", "log_probability"])

    return narrow.mapInArrow(count, f"id {narrow.schema['id'].dataType.simpleString()}, n_tokens long, log_probability double")
