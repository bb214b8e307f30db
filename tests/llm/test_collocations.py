"""Phrase collocations against counting all phrases one by one. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from trackline.llm import collocations as mined

DOCS = "doc_id long, text string, lang string, n long, score long, a string"


def counted_plainly(rows, least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            counts[lang].update(tuple(piece[i : i + k]) for i in range(len(piece)) for k in range(1, 6) if i + k <= len(piece))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and a >= count[p[i:j]]}
        rated = []
        for p, a in phrases.items():
            if p not in held:
                score, k = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rated)[:top], 1)]
    return sorted(out)


def corpus(documents: int) -> list[tuple]:
    chance = random.Random(documents)
    words = ["The", "the", "city", "of", "été", "ÉTÉ", "x\x00", "new", "York", "a-b", "w"] + [f"r{i}" for i in range(40)]
    weights = [9, 9, 5, 9, 3, 1, 1, 4, 4, 1, 6] + [1] * 40
    gaps = [" "] * 30 + ["\t ", ", ", ".", "\n", "\r\n", "\x0b", "  ", ": "]
    rows = []
    for i in range(documents):
        text = "".join(w + chance.choice(gaps) for w in chance.choices(words, weights, k=chance.randint(0, 80)))
        rows.append((i, text + "in the year of our lord", chance.choice(["en", "en", "de", None, "und", ""])))
    rows += [(None, None, "en"), (-1, "", None), (-2, ". , \t", "fr"), (-3, "of the " * 30_000, "en"), *rows[:20]]
    return rows


@pytest.mark.parametrize("small_groups", [False, True])
def test_equals_counting_every_phrase(spark, monkeypatch, small_groups):
    if small_groups:
        # Prefixes are dealt to many groups, and most of them further by the words that follow.
        monkeypatch.setattr(mined, "GROUP_SUFFIXES", 50)
        monkeypatch.setattr(mined, "LARGE_PREFIX", 20)
    rows = corpus(300)
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], DOCS).repartition(5)
    got = mined.collocations(docs, least_count=8, top=100)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = counted_plainly(rows, 8, 100)
    assert len(expected) > 150
    assert sorted(map(tuple, got.collect())) == expected


def test_corpora_without_phrases(spark):
    docs = spark.createDataFrame([(1, "one, two. three", "en", 1, 2, "x"), (2, None, None, 1, 2, "x")], DOCS)
    assert mined.collocations(docs, least_count=1).count() == 0
    assert mined.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    counts = spark.createDataFrame([("en", "a b", 2, 9 * 10**15), ("en", "a", 1, 9 * 10**15 + 7), ("en", "b", 1, 10**16)], "lang string, phrase string, depth int, a long")
    words = spark.createDataFrame([("en", 10**17)], "lang string, n long")
    assert mined._scored(counts, words).first()["score"] == 1000 * 9 * 10**15 * 10**17 // ((9 * 10**15 + 7) * 10**16)
