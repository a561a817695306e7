"""Hard negatives against a sort of all pairs in Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import negatives

SCHEMA = "vec_id long, label string, embedding array<double>, slot int, Anchor string"


def plain(rows, every=3, positives=5, hard=5, least=80):
    def fine(r):
        return r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])

    def score(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a[2], b[2]))

    rows, out = [r for r in rows if fine(r)], []
    anchors = {}
    for r in sorted((r for r in rows if r[0] % every == 0), key=lambda r: (r[0], r[1], r[2])):
        anchors.setdefault(r[0], r)
    for a in anchors.values():
        others = sorted(((score(a, r), r) for r in rows if r[0] != a[0]), key=lambda x: (-x[0], x[1][0]))
        for p, positive in [x for x in others if x[1][1] == a[1]][:positives]:
            window = [x for x in others if x[1][1] != a[1] and least * p <= 100 * x[0] <= 100 * p][:hard]
            out += [(a[0], positive[0], i + 1, r[0], p, s) for i, (s, r) in enumerate(window)]
    return sorted(out)


def found(spark, rows, **settings):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 3 == 0, **settings).collect())


@pytest.fixture
def rows():
    rng = random.Random(5)
    rows = [(i, rng.choice("abc"), [rng.choice([-0.5, 0.1, 0.3, 0.9]) for _ in range(4)], 1, "x") for i in range(150)]
    rows += [(900 + i, "b", rows[3][2], 1, "x") for i in range(40)]  # a large group of equal vectors
    return rows


def test_matches_all_pairs(spark, rows, monkeypatch):
    want = plain(rows)
    assert len(want) > 500 and found(spark, rows) == want
    monkeypatch.setattr(negatives, "TILE", 64)
    monkeypatch.setattr(negatives, "BLOCK", 40)  # many blocks of anchors, too
    assert found(spark, rows) == want


def test_odd_rows(spark, rows):
    nan, inf = float("nan"), float("inf")
    odd = rows[:60] + [(None, "a", [0.9] * 4, 1, "x"), (300, None, [0.9] * 4, 1, "x"), (303, "a", None, 1, "x"), (306, "a", [0.9, None], 1, "x"),
                       (309, "a", [nan, 1.0], 1, "x"), (312, "a", [inf, 1.0], 1, "x"), (315, "a", [], 1, "x"), (318, "b", [0.9, 0.9], 1, None),
                       (321, "c", [0.9] * 6, 1, "x"), rows[0], rows[1], (3, "b", [0.9] * 4, 1, "x")]
    assert found(spark, odd) == plain(odd)
    assert found(spark, odd[:0]) == []
    assert found(spark, [(0, "a", [1.0], 1, "x")]) == []


def test_products_are_exact_at_any_size():
    rng = np.random.default_rng(1)
    for size in (100, 1 << 20, 1 << 27):
        a, b = (rng.integers(-size, size, (5, 30)).astype(float) for _ in range(2))
        want = [[min(max(sum(int(x) * int(y) for x, y in zip(r, s)), -negatives.LARGEST), negatives.LARGEST) for s in b] for r in a]
        assert negatives.products(a, b).tolist() == want


def test_slots_answer_overlapping_windows(spark):
    slots = [(1, 5, [(5, 9), (4, 2)]), (1, 9, []), (1, 20, [(15, 1)]), (2, 7, [(7, 7), (7, 8), (6, 1)])]
    table = spark.createDataFrame(slots, "anchor_id long, slot long, own array<struct<score: long, id: long>>")
    got = {(r["anchor_id"], r["slot"]): [tuple(t) for t in r["top"]] for r in negatives.up_to_each_limit(table, 2).collect()}
    assert got == {(1, 5): [(5, 9), (4, 2)], (1, 9): [(5, 9), (4, 2)], (1, 20): [(15, 1), (5, 9)], (2, 7): [(7, 7), (7, 8)]}
