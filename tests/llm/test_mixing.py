"""Source mixing against targets worked out independently."""

from fractions import Fraction

from pyspark.sql import functions as F

from rxcollate.llm import mixing
from rxcollate.operators import skew_join


def targets(sizes, weights=(5, 2, 1)):
    """Exact targets by source: shares of one and a half times all words, at most twice a source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), Fraction(3, 2) * sum(sizes.values())
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        share = {s: Fraction(2 * sizes[s]) if s in full else rest * weight[s] / open_weight for s in order}
        above = {s for s in order if share[s] > 2 * sizes[s]}
        if not above:
            return share
        full |= above


def test_mix_meets_exact_targets_with_a_large_source_in_parts(spark, monkeypatch):
    source = F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5))
    rows = spark.range(6000).select(
        F.col("id").alias("key"), source.alias("source"), (F.col("id") % 11).alias("size")
    )
    whole = sorted(map(tuple, mixing.repetitions(rows).collect()))
    monkeypatch.setattr(skew_join.join_split, "__defaults__", ("inner", 100))  # every source is split
    split = mixing.repetitions(rows).collect()
    assert sorted(map(tuple, split)) == whole and len(whole) == 6000
    sizes, taken = {}, {}
    for r in split:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
    want = targets(sizes)
    for r in split:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 and 0 <= r.copies <= 2
    assert all(abs(taken[s] - want[s]) <= 0.01 * want[s] + 10 for s in want)
