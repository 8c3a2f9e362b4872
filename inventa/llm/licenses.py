"""License notices in documents, by a positional index of rare words.

The index lists where the rarest words of known notices stand in them; how rare a
word is gets counted over all documents. Each occurrence of such a word in a
document says where the notice would have to begin, and only places on which all
rare words of a notice agree are looked at. There the notice's key phrase must stand
word for word, and the other words, weighted by rarity, must agree with their places. Phrases that name a licence in passing are counted wherever they stand.

Nulls count as empty text. Repeated rows and ids give one result row each. Other
columns of the input are ignored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.session import ship_package

#: Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by label: the usual wording, and the key phrase that must stand in it.
NOTICES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    "bsd-3-clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    "cc-by-4.0": ("Licensed under CC BY 4.0", "cc by 4 0"),
    "cc-by-nc-4.0": ("Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    "gpl-3.0": ("This work is licensed under the GNU General Public License, version 3", "gnu general public license version 3"),
    "mit": ("Released under the MIT License", "mit license"),
    "mit-text": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
                 "permission is hereby granted free of charge"),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "mozilla public license v 2 0"),
}

#: Words of each key phrase that the index lists.
RARE_WORDS = 3
#: Share of a notice's weight that must agree on its place.
AGREEMENT = 0.5

# Letters of ASCII in lower case, digits and all other characters stay; the rest parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def phrase_places(words: list[bytes], phrase: list[bytes], first: dict[bytes, list[int]]) -> list[int]:
    """Where a phrase's words stand one after another; ``first`` has the places of some words."""
    return [i for i in first.get(phrase[0], ()) if words[i:i + len(phrase)] == phrase]


class NoticeIndex:
    """The positional index; ``rarity`` gives the weight of each licence word."""

    def __init__(self, rarity: dict[bytes, float], notices: dict[str, tuple[str, str]] = NOTICES):
        self.rarity = rarity
        self.notices = {label: split_words(wording) for label, (wording, _) in notices.items()}
        self.weight = {label: sum(rarity[w] for w in words) for label, words in self.notices.items()}
        self.keys: dict[str, tuple[int, list[bytes]]] = {}
        #: Where the rarest words of each key phrase stand in its notice: without them the notice can't be there.
        self.postings: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        #: How many places of each notice are listed, and how many different words stand there.
        self.posted: dict[str, int] = {}
        self.words: dict[str, int] = {}
        for label, (_, phrase) in notices.items():
            key, words = split_words(phrase), self.notices[label]
            start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            self.keys[label] = start, key
            rarest = sorted(range(len(key)), key=lambda i: -rarity[key[i]])[:RARE_WORDS]
            self.posted[label] = len(rarest)
            self.words[label] = len({key[i] for i in rarest})
            for i in rarest:
                self.postings[key[i]].append((label, start + i))

    def find(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the notices in a text, with the share of their weight that agrees."""
        found: dict[str, float] = {}
        rare = self.postings.keys() & set(words)
        agree = Counter(label for word in rare for label in {label for label, _ in self.postings[word]})
        wanted = {word: here for word in rare if (here := [p for p in self.postings[word] if agree[p[0]] == self.words[p[0]]])}
        if not wanted:
            return found
        starts = Counter((label, i - at) for i, word in enumerate(words) if word in wanted for label, at in wanted[word])
        for (label, start), n in starts.items():
            offset, key = self.keys[label]
            if n == self.posted[label] and start + offset >= 0 and words[start + offset:start + offset + len(key)] == key:
                agreed = sum(self.rarity[w] for j, w in enumerate(self.notices[label], start)
                             if 0 <= j < len(words) and words[j] == w)
                if (share := agreed / self.weight[label]) >= AGREEMENT:
                    found[label] = min(1.0, max(share, found.get(label, 0.0)))
        return found


def word_rarity(docs: DataFrame, text_col: str = "text") -> dict[bytes, float]:
    """The inverse document frequency, over all documents, of every word of the notices."""
    wanted = sorted({w for wording, key in NOTICES.values() for w in split_words(wording) + split_words(key)})

    def count(batches):
        seen, n, vocabulary = Counter(), 0, set(wanted)
        for b in batches:
            n += b.num_rows
            for t in b.column(0):
                seen.update(vocabulary.intersection(split_words(t.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([*seen, b""], pa.binary()), pa.array([*seen.values(), n], pa.int64())], ["word", "n"])

    rows = docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    seen = {bytes(r.word): r.n for r in rows}
    return {w: math.log((seen.get(b"", 0) + 1) / (seen.get(w, 0) + 1)) + 1e-3 for w in wanted}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_words``, ``places`` (where the words
    of a phrase begin), ``phrase_labels``, ``notice_labels`` and ``score``: the best
    agreement of a notice, or 0.5 if only a phrase was found, else 0."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rarity = word_rarity(docs, text_col)
    phrases = [(split_words(p), label) for p, label in PHRASES.items()]
    starts = {p[0] for p, _ in phrases}

    def scan(batches):
        index = NoticeIndex(rarity)
        for b in batches:
            out = []
            for t in b.column(1):
                words = split_words(t.as_py())
                places, labels = [], set()
                if b"license" in words:
                    first = defaultdict(list)
                    for i, w in enumerate(words):
                        if w in starts:
                            first[w].append(i)
                    for phrase, label in phrases:
                        if at := phrase_places(words, phrase, first):
                            places += at
                            labels.add(label)
                found = index.find(words)
                out.append((len(words), sorted(places), sorted(labels), sorted(found), max([*found.values(), 0.5 * bool(labels)])))
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())
            cols = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(list(c), k) for c, k in zip(cols, kinds))],
                                             ["id", "n_words", "places", "phrase_labels", "notice_labels", "score"])

    return narrow.mapInArrow(scan, f"id {narrow.schema['id'].dataType.simpleString()}, n_words long, places array<long>, "
                                   "phrase_labels array<string>, notice_labels array<string>, score double")
