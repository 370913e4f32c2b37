"""Hand-worked cases for the column functions: codes, padding, units, text."""

import pytest
from pyspark.sql import functions as F

from rxcollate.functions import (
    as_double,
    clean_field,
    first_word,
    ndc_from_hyphenated,
    ndc_from_segments,
    nine_digit,
    segment_to_int,
    strip_ws,
    unit_numerator,
    zfill,
)
from rxcollate.functions.units import amount_to_mg, schedule_digit


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize(
    "lbl, prod, ndc",
    [("000002", "0014", "000020014"), ("000002", "1E2", "000020100"), ("123456", "7", "1234560007"),
     ("12.7", "3", "000120003"), ("-12", "5", "-00120005")],
)
def test_ndc_from_segments(spark, lbl, prod, ndc):
    df = spark.createDataFrame([(lbl, prod)], "a string, b string")
    got = df.select(ndc_from_segments(segment_to_int("a"), segment_to_int("b")).alias("n")).first().n
    assert got == ndc


@pytest.mark.parametrize("text", ["*123", "12D", "12F", "", None, "1 2"])
def test_non_numeric_segments(spark, text):
    assert one(spark, segment_to_int(F.col("v")), text) is None


@pytest.mark.parametrize(
    "raw, ndc, passes",
    [("0002-1200", "000021200", True), ("12345-678", "123450678", True), ("123", "001230000", True),
     ("1234-n12", "012340N12", False), ("12345-a6789", "12345A6789", True),
     ("1-2-3", "0000102-3", False)],
)
def test_ndc_from_hyphenated(spark, raw, ndc, passes):
    assert one(spark, ndc_from_hyphenated(F.col("v")), raw) == ndc
    assert one(spark, nine_digit(ndc_from_hyphenated(F.col("v"))), raw) is passes


@pytest.mark.parametrize("value, width, out", [("7", 4, "0007"), ("12345", 3, "12345"),
                                               ("-7", 4, "-007"), ("+7", 3, "+07"), ("", 2, "00")])
def test_zfill_never_truncates(spark, value, width, out):
    assert one(spark, zfill(F.col("v"), width), value) == out


def test_null_stays_null(spark):
    assert one(spark, zfill(F.col("v"), 4), None) is None
    assert one(spark, ndc_from_hyphenated(F.col("v")), None) is None


@pytest.mark.parametrize("raw, out", [("  MG \r", "MG"), ("NA", None), ("N/A", None), ("\t", None),
                                      ("nan", None), ("Na", "Na"), ("#N/A N/A", None)])
def test_clean_field(spark, raw, out):
    assert one(spark, clean_field(F.col("v")), raw) == out


def test_strip_and_words(spark):
    assert one(spark, strip_ws(F.col("v")), "\xa0 mg/5mL \t") == "mg/5mL"
    assert one(spark, unit_numerator(F.col("v")), "mg/5mL") == "MG"
    assert one(spark, unit_numerator(F.col("v")), "[hp_X]") == "[HP_X]"
    assert one(spark, first_word(F.col("v")), "CODEINE PHOSPHATE") == "CODEINE"
    assert one(spark, first_word(F.col("v")), "MORPHINE") == "MORPHINE"


@pytest.mark.parametrize("raw, out", [("5", 5.0), (" 5.0 ", 5.0), ("1e3", 1000.0), ("12D", None),
                                      ("abc", None), (None, None)])
def test_as_double(spark, raw, out):
    assert one(spark, as_double(F.col("v")), raw) == out


def test_mg_in_double_arithmetic(spark):
    df = spark.createDataFrame([(12.5, "UG"), (2.0, "mg"), (0.02, "G")], "a double, u string")
    got = [r.mg for r in df.select(amount_to_mg("a", "u").alias("mg")).collect()]
    assert got[0] >= 0.0125 and got[1] is None and got[2] == pytest.approx(20.0)


def test_schedule_digits(spark):
    vals = ["CI", "CII", "CIII", "CIV", "CV", "cii", "C2", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.s for r in df.select(schedule_digit("v").alias("s")).collect()]
    assert got == ["1", "2", "3", "4", "5", None, None, None]
