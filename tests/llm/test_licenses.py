"""Licence phrases and notices in small texts; the texts are made up."""

import random
import re

import pytest

from inventa.llm.licenses import AGREEMENT, NOTICES, PHRASES, NoticeIndex, scan_licenses, split_words

TEXTS = [
    "Some words. Released under the MIT License.", "mit-license MIT\nLicense and the Apache license", None, "", "mit licenses, general public",
    "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0. More text follows here",
    "by the version of this work licensed under it", "MITLicense mit  license é license", "General Public License " * 300,
    "License, Version 2.0", "Permission is hereby granted, free of charge, to any person obtaining a copy of that software",
]


def test_phrases_equal_a_plain_search_and_notices_are_found(spark):
    docs = spark.createDataFrame([(i, t, 0.1) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double")
    got = {r.id: r for r in scan_licenses(docs).collect()}
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
        places = sorted((at, label) for p, label in PHRASES.items() for at in range(len(words)) if words[at:at + len(p.split())] == p.split())
        assert got[i].n_words == len(words) and got[i].places == [at for at, _ in places]
        assert got[i].phrase_labels == sorted({label for _, label in places})
        assert 0 <= got[i].score <= 1
    notices = {i: r.notice_labels for i, r in got.items() if r.notice_labels}
    assert notices == {0: ["mit"], 5: ["gpl-3.0"], 6: ["cc-by-nc-4.0"], 11: ["mit-text"]}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_equal_a_search_at_every_word():
    words = sorted({w for wording, _ in NOTICES.values() for w in split_words(wording)})
    index = NoticeIndex({w: 0.1 + len(w) for w in words})
    draw = random.Random(5)
    for _ in range(400):
        text = []
        for _ in range(draw.randrange(4)):  # made-up texts of notices with changed, missing and strange words
            notice = split_words(draw.choice(list(NOTICES.values()))[draw.randrange(2)])
            text += [draw.choice(words) if draw.random() < 0.1 else w for w in notice[draw.randrange(2):]]
            text += draw.choices(words, k=draw.randrange(3))
        want = {}
        for label, (wording, phrase) in NOTICES.items():
            notice, key = split_words(wording), split_words(phrase)
            offset = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
            for start in range(-offset, len(text)):
                if text[start + offset:start + offset + len(key)] == key:
                    same = [w for i, w in enumerate(notice, start) if 0 <= i < len(text) and text[i] == w]
                    share = sum(map(index.rarity.get, same)) / sum(map(index.rarity.get, notice))
                    if share >= AGREEMENT:
                        want[label] = max(share, want.get(label, 0))
        assert index.find(text) == pytest.approx(want)
