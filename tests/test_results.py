"""Results for users of the directories: CSV exports classified, rejects, claims and further classes."""

import datetime

import pytest

from rxcollate.operators import claims, classify, rejects


def test_json_is_judged_strictly():
    valid = ["[]", " {} ", '"x"', "1.5e3", "null", '{"a": 1, "a": 2}']
    invalid = [None, "", " ", "[1,]", "NaN", "[Infinity]", "{'a': 1}", "[] []", "01", '"\t"', "[" * 100_000]
    assert all(map(rejects.is_json, valid)) and not any(map(rejects.is_json, invalid))


def test_claims_take_the_data_of_their_fill_year(spark):
    values = "name string, proprietary_name string, schedule string"
    history = spark.createDataFrame(
        [("1", 2003, 2004, "A", None, "2"), ("1", 2006, 2006, "B", None, "2"), ("2", 2001, 2018, None, None, None)],
        f"ndc string, first_year int, last_year int, {values}")
    latest = spark.createDataFrame([("1", "B", None, "2"), ("2", None, None, None)], f"ndc string, {values}")
    rows = [(1, 2002, "1"), (2, 2003, "1"), (3, 2005, "1"), (4, 2018, "1"), (5, None, "1"), (6, 2005, "9"), (7, 2005, None), (8, 2001, "2")]
    filled = claims.claims_as_filled(spark.createDataFrame(rows, "claim_id long, fill_year int, ndc string"), history, latest)
    got = {r.claim_id: (r.listed_from, r.name, r.superseded) for r in filled.collect()}
    none = (None, None, None)
    assert got == {1: none, 2: (2003, "A", True), 3: (2003, "A", True), 4: (2006, "B", False), 5: none, 6: none, 7: none, 8: (2001, None, False)}


def test_treatment_history_counts_recovery_from_the_first_opioid_on(spark):
    day = lambda n: datetime.date(2000, 1, n)
    rows = [(1, day(5), "o"), (1, day(5), "o"), (1, day(9), "both"), (1, day(2), "r"), (1, day(5), "r"), (2, day(1), "r"), (3, day(3), "o"),
            (3, None, "o"), (None, day(1), "o"), (4, day(1), "low"), (5, day(7), "both"), (3, day(4), "x")]
    codes = spark.createDataFrame([("o", 1, 0), ("r", 0, 1), ("both", 1, 1), ("low", -1, 0)], "ndc string, opioid int, recovery int")
    got = claims.opioid_treatment_history(spark.createDataFrame(rows, "patient_id long, fill_date date, ndc string"), codes)
    assert sorted(map(tuple, got.collect())) == [
        (1, 3, 2, day(5), day(9), 2, day(5), 0), (3, 1, 1, day(3), day(3), 0, None, None), (5, 1, 1, day(7), day(7), 1, day(7), 0)]


def test_threshold_classes_take_the_maximum_of_all_records(spark):
    records = spark.createDataFrame(
        [("a", "X", 5.0), ("a", "Y", 1.0), ("b", "X", 1.0), ("c", "X", None), ("c", "Z", 9.0), ("d", "X", None)],
        "ndc string, firstword string, mg double")
    rules = spark.createDataFrame([("K", "X", 9.0), ("K", "X", 4.0), ("K", "Y", 2.0), ("L", "Z", 9.0)], "class string, ingredient string, min_mg double")
    got = sorted(map(tuple, classify.threshold_classes(rules, records).collect()))
    assert got == [("a", "K", 1), ("b", "K", -1), ("c", "L", 1), ("d", "K", -1)]


def test_inferred_classes_follow_drugs_with_the_same_ingredients(spark):
    classes = spark.createDataFrame(
        [("1", "P"), ("1", "Q"), ("2", "Q"), ("3", "R"), ("3", "R"), ("4", "N"), ("5", None)], "ndc string, drug_class string")
    sets = [("1", ["a", "b"]), ("2", ["a", "b"]), ("3", ["a"]), ("5", ["a", "b"]), ("6", ["a"]), ("7", ["c"]), ("4", ["d"])]
    drugs = spark.createDataFrame([(str(i),) for i in range(1, 9)], "ndc string")
    got = classify.inferred_drug_classes(classes, spark.createDataFrame(sets, "ndc string, ingredients array<string>"), drugs)
    assert sorted(map(tuple, got.collect())) == [("5", "Q", 2, 2), ("6", "R", 1, 1), ("7", None, 0, 0), ("8", None, 0, 0)]
