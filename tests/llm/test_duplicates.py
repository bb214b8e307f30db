"""Near-duplicate texts and vectors against comparisons of all pairs, on rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from trackline.llm.near_duplicates import document_components
from trackline.llm.vector_duplicates import vector_components

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text):
    words = (text or "").translate(ASCII_LOWER).encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "ONE  two"), (5, "one"), (6, "Ünï two three four five six")]
    for base in range(7, 207, 20):
        text = chance.choices(words, k=chance.choice([30, 120, 400]))
        for doc_id in range(base, base + 20):
            copy = list(text)
            for _ in range(chance.randint(0, 4)):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            rows.append((doc_id, " ".join(copy)))
    rows.append((207, " ".join(chance.choices(words, k=30_000))))
    return rows


def test_documents_link_like_all_pairs(spark, texts):
    # Column names that the operator also uses itself.
    rows = [(doc_id, text, 1, "x") for doc_id, text in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int, component_id string")
    got = {r.doc_id: r for r in document_components(docs, percent=85).collect()}
    sets = {doc_id: shingles(text) for doc_id, text in texts}
    linked = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    assert linked
    expected = components(sets, linked)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_documents_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    got = sorted(document_components(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(1, 1, True), (1, 1, True), (None, None, True)]
    assert document_components(docs.limit(0)).count() == 0


def test_vectors_link_like_all_pairs(spark):
    random_ = np.random.default_rng(3)
    rows, vectors = [], {}
    for group in range(12):
        base = random_.standard_normal(16)
        for copy in range(10):
            noise = random_.standard_normal(16) * random_.choice([0.0, 0.1, 0.16])
            vectors[len(rows)] = ((base + noise) * (1 + copy), group % 3)
            rows.append((len(rows), [float(x) for x in vectors[len(rows)][0]], group % 3))
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(200 + i, vector, 1) for i, vector in enumerate(odd)]
    rows += [(300, rows[0][1], None), (301, rows[0][1], None), (None, rows[0][1], 0)]
    got = {r.vec_id: r for r in vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: (v / np.linalg.norm(v), label) for i, (v, label) in vectors.items()}
    linked = [(a, b) for a in unit for b in unit if a < b and unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.98]
    expected = components(unit, linked)
    assert {i: got[i].component_id for i in unit} == expected
    assert {i: got[i].n_links for i in unit} == {i: sum(i in pair for pair in linked) for i in unit}
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i is None or i >= 200)
