"""Hard negatives against comparing all vectors. All vectors are made up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from trackline.llm import hard_negatives as mined

VECTORS = "vec_id long, embedding array<float>, label int, id string, score string, is_anchor string"


def mined_plainly(rows, anchors) -> set[tuple]:
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, vector in usable:
        if i not in anchors:
            continue
        scores = {j: sum(a * b for a, b in zip(vector, other)) for j, _, other in usable}
        order = sorted(usable, key=lambda row: (-scores[row[0]], row[0]))
        for p in [j for j, other, _ in order if other == label and j != i][:5]:
            near = [j for j, other, _ in order if other != label and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            out |= {(i, p, rank, j, scores[p], scores[j]) for rank, j in enumerate(near, 1)}
    return out


def vectors(n: int) -> list[tuple]:
    chance = random.Random(n)
    centres = [[chance.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(n):
        centre = chance.choice(centres)
        # A coarse grid makes many ties; a third of all vectors are equal.
        v = [0.5] * 8 if i % 3 == 0 else [round(2 * (c + chance.gauss(0, 0.4))) / 2 for c in centre]
        rows.append((i, v, chance.choice([0, 0, 0, 1, 2])))
    rows[7] = (7, None, 1)
    rows[8] = (8, [1.0] * 8, None)
    rows[10] = (10, [1.0] * 7 + [None], 1)
    rows[11] = (11, [1.0] * 7 + [float("nan")], 1)
    rows[13] = (13, [1.0] * 7 + [float("-inf")], 1)
    rows[20] = (20, [], 1)
    rows[21] = (21, [3.0, 2.0], 0)
    return rows + [(None, [1.0] * 8, 1), (n, [9.0] * 8, 77)]


@pytest.mark.parametrize("block", [1 << 13, 40])
def test_equals_comparing_all_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(mined, "ROW_BLOCK", block)
    monkeypatch.setattr(mined, "ANCHOR_BLOCK", block // 4)
    rows = vectors(400)
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], VECTORS)
    got = mined.hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = mined_plainly(rows, set(range(0, 401, 10)))
    assert len(expected) > 100
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert mined.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mined.hard_negatives(table, F.lit(False)).count() == 0


def test_large_components_score_exactly(spark):
    big = 2.0**21
    rows = [(0, [big, 1.0], 0), (1, [big, 2.0], 0), (2, [big, 1.5], 1), (3, [big, 3.0], 1)]
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], VECTORS)
    got = mined.hard_negatives(table, F.col("vec_id") == 0)
    assert {tuple(r) for r in got.collect()} == mined_plainly(rows, {0})
