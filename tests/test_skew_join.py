"""Joins that split frequent keys: equal to plain joins, also where most lookups are missing."""

from collections import Counter

import pytest
from snapshots import Store, fixed

from rxcollate.operators import collate, skew_join
from rxcollate.operators.skew_join import join_split
from rxcollate.sources.catalog import snapshot_catalog


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain_join(spark, how):
    # Key 1 is frequent on both sides, 2 on the left, 3 on the right, 4 has no partner; rows repeat.
    left = [(1, i % 20) for i in range(40)] + [(2, i) for i in range(15)] + [(3, 0), (4, 1), (4, 1), (None, 5)] + [(5, i) for i in range(12)]
    right = [(1, i % 7) for i in range(21)] + [(2, 9)] + [(3, i) for i in range(17)] + [(None, 5), (6, 1)]
    found = join_split(spark.createDataFrame(left, "k int, a int"), spark.createDataFrame(right, "k int, b int"), ["k"], how, part_rows=4)
    expected = Counter((k, a, b) for k, a in left for j, b in right if k is not None and k == j)
    if how == "left":
        expected += Counter((k, a, None) for k, a in left if k is None or k not in {j for j, _ in right})
    assert found.columns == ["k", "a", "b"]
    assert Counter(tuple(r) for r in found.collect()) == expected


def test_split_join_of_distinct_rows(spark):
    left = [(1, i % 6) for i in range(40)] + [(2, 1), (2, 1), (None, 5), (None, 5)]
    right = [(1, i % 7) for i in range(21)] + [(2, 9), (2, 9), (None, 5)]
    sides = spark.createDataFrame(left, "k int, a int"), spark.createDataFrame(right, "k int, b int")
    found = join_split(*sides, ["k"], part_rows=4, distinct=True)
    expected = {(k, a, b) for k, a in left for j, b in right if k is not None and k == j}
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected)


def test_split_join_of_empty_tables(spark):
    rows, none = spark.createDataFrame([(1, 2)], "k int, a int"), spark.createDataFrame([], "k int, b int")
    assert join_split(rows, none, ["k"]).collect() == []
    assert [tuple(r) for r in join_split(rows, none, ["k"], "left").collect()] == [(1, 2, None)]
    assert join_split(none, rows, ["k"], "left").collect() == []


def test_other_kinds_of_join_are_refused(spark):
    rows = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError, match="outer"):
        join_split(rows, rows, ["k"], "outer")


def test_many_missing_lookups(spark, monkeypatch):
    monkeypatch.setattr(skew_join.join_split, "__defaults__", ("inner", 5))
    store = Store()
    store.add("listings", "20070101000000", [fixed("mid_listings", lblcode=i, prodcode=1, tradename=f"d{i}") for i in range(1, 31)]
              + [fixed("mid_listings", lookup="K", lblcode=99, prodcode=1, tradename="k")])
    store.add("formulat", "20070101000000", [fixed("mid_formulat", ai_strength=i, ai_unit="MG", active_ingred="X") for i in range(1, 13)])
    store.add("schedule", "20070101000000", [fixed("mid_schedule", schedule=2), fixed("mid_schedule", schedule=3)])
    files, lines = store.frames(spark)
    found = collate.collate_mid_era(snapshot_catalog(files), lines)
    codes = [f"{i:05d}0001" for i in range(1, 31)]
    # Lines without a lookup belong together: each drug has both schedules and all 12 amounts.
    drugs = Counter((r.ndc, r.schedule) for r in found.drugs.collect())
    assert drugs == Counter([(c, s) for c in codes for s in "23"] + [("000990001", None)])
    ingredients = Counter((r.ndc, r.amount) for r in found.ingredients.collect())
    assert ingredients == Counter((c, str(i)) for c in codes for i in range(1, 13))


def test_repeated_lines_are_parsed_once(spark):
    store = Store()
    line = fixed("old_listings", lookup="A", lblcode=1, prodcode=2, tradename="x")
    store.add("listings", "20030101000000", ["", line + "  ", line + "\r"])
    store.add("listings", "20030201000000", [line, "  \r"])
    store.add("listings", "20040201000000", [line])
    files, lines = store.frames(spark)
    found = collate.line_dictionary(snapshot_catalog(files), lines, collate.OLD_LAYOUTS)
    kept = found.select("year", "text", collate.key_manifest_pos().alias("file"), collate.key_line_no().alias("line"))
    assert sorted(tuple(r) for r in kept.collect()) == [(2003, line, 1, 2), (2004, line, 3, 1)]
