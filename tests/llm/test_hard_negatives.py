"""Hard negatives against exact scores of all pairs in Python integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxcollate.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id long, block int, score long"


def expected(rows, positives=5, negatives=3):
    known = {}
    for i, vector, label in sorted((r for r in rows if r[0] is not None), key=str):
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    out = []
    for anchor, (label, vector) in known.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in known.items() if i != anchor)
        for score, positive in [s for s in scores if known[s[1]][0] == label][:positives]:
            fitting = [s for s in scores if known[s[1]][0] != label and -50 * score <= -100 * s[0] <= -95 * score]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i) in enumerate(fitting[:negatives])]
    return sorted(out)


def mined(spark, rows):
    vectors = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    near = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(4)]
    out = [(i, [x + rng.gauss(0, 0.1) for x in near[i % 4]], rng.choice([1, 1, 1, 2, 3])) for i in range(300)]
    out += [(1000 + i, near[i % 4], i % 3) for i in range(40)]  # equal vectors, so equal scores
    inf, nan = math.inf, math.nan
    return out + [
        (2000, None, 1), (2010, near[0], None), (None, near[0], 1), (2020, [1.0, None], 1), (2030, [nan], 1), (2040, [inf], 2),
        (2050, [], 1), (2060, [0.0] * 8, 1), (2070, near[1][:5], 2), (2080, near[2] + [0.5], 2), (40, *out[40][1:]), (5000, near[3], 99)]


def test_equals_brute_force(spark, rows):
    assert mined(spark, rows) == expected(rows)
    assert len(expected(rows)) > 100


def test_many_blocks_and_stripes(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "STRIPE_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "TILE", 200)
    assert mined(spark, rows) == expected(rows)


def test_components_too_large_for_packing(spark, rows):
    large = [(i, v and [x and x * 1e5 for x in v], label) for i, v, label in rows[:120]]
    large += [(500, [3e6] * 8, 1), (510, [2.9e6] * 8, 2), (511, [2.8e6] * 8, 1)]
    assert mined(spark, large) == expected(large)


def test_empty_table(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [0.5], 1), (2, [0.5], 2)]) == []


@pytest.mark.parametrize("scale", [1, 300, 10**6, 10**9])
def test_packed_products_are_exact(scale):
    rng = np.random.default_rng(4)
    a, b = rng.integers(-scale, scale + 1, (5, 30)), rng.integers(-scale, scale + 1, (17, 30))
    exact = a.astype(object) @ b.astype(object).T
    limit = np.iinfo(np.int64).max
    assert (hard_negatives.packed_products(a.astype(float), b.astype(float)) == np.clip(exact, -limit, limit)).all()
