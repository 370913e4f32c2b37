"""How the lines are parsed: where they are read, by code that the JVM can compile."""

import re

import pytest
from snapshots import Store, fixed, product_line

from rxcollate import jobs
from rxcollate.functions.text import strip_ws
from rxcollate.operators import collate
from rxcollate.session import cut_lineage, stored
from rxcollate.sources.catalog import snapshot_catalog
from rxcollate.sources.lines import lines_near

COMPILED_UP_TO = 8000  # bytes of a method; longer ones stay interpreted, which is many times slower


@pytest.fixture()
def tables(spark):
    store = Store()
    store.add("listings", "20030301000000", [fixed("old_listings", lookup="1", lblcode="12", prodcode="3", tradename="A")])
    store.add("product", "20150301000000", [
        "PRODUCTNDC" + "\t" * 16,
        product_line(17, ndc="0001-0002", name="a", ingredient=" x ; y ", amount="1;2 ", unit="mg/1;g"),
        '0001-0003\t\t"b ""2"""\t\tc' + "\t" * 8 + "z\t5\tmg\t\tCII",
    ], encoding="latin-1")
    files, lines = store.frames(spark)
    return cut_lineage(snapshot_catalog(files)), lines


def plan(df):
    return df._jdf.queryExecution().executedPlan()


def test_product_lines_are_parsed_without_a_shuffle_by_file(tables):
    catalog, lines = tables
    text = plan(collate.product_rows(catalog, lines)).toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_product_lines_are_spread_before_they_are_parsed(tables):
    text = plan(collate.product_rows(*tables)).toString()
    assert re.search(r"hashpartitioning\(file_id#\d+L, line_no#\d+L, \d+\), REPARTITION_BY_COL", text)


def test_drug_rows_do_not_read_formulations(tables):
    assert "old_formulat" not in plan(collate.collate_old_era(*tables).drugs).toString()


def test_fixed_width_parsing_can_be_compiled(spark, tables):
    rows = collate.shared_rows(*tables, collate.OLD_LAYOUTS + collate.MID_LAYOUTS)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan(rows))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    parsing = [part for part in code.split("\n== Subtree") if "_values" in part.split("Generated code:")[0]]
    sizes = [int(n) for part in parsing for n in re.findall(r"maxMethodCodeSize:(\d+)", part)]
    assert sizes and max(sizes) < COMPILED_UP_TO


def test_lines_are_parsed_without_functions_that_spark_interprets(tables):
    # A higher-order function keeps its whole step from being compiled.
    products = collate.collate_new_era(*tables)
    rows = [collate.shared_rows(*tables, collate.OLD_LAYOUTS + collate.MID_LAYOUTS), products.drugs, products.ingredients]
    assert not [text for text in (plan(df).toString() for df in rows) if "lambda" in text]


def test_padding_of_every_kind_is_stripped(spark):
    # Made-up lines: tabs and carriage returns around fields, inside a name and at the ends of lines.
    line = fixed("old_listings", lookup="\t1 ", lblcode=" 12\t", prodcode="3", tradename=" A\tB \t").rstrip(" ")
    store = Store()
    store.add("listings", "20030301000000", [line, line + "\r", line + " \r  ", " \t\r"])
    store.add("product", "20150301000000", [
        "PRODUCTNDC" + "\t" * 16 + "\r", product_line(17, ndc="0001-0002", name="é\r", schedule="CII") + "\r",
    ], encoding="latin-1")
    files, lines = store.frames(spark)
    catalog = snapshot_catalog(files)
    rows = collate.shared_rows(catalog, lines, collate.OLD_LAYOUTS).select("lookup", "lbl", "prod", "tradename", "line_no")
    assert [tuple(r) for r in rows.collect()] == [("1", 12, 3, "A\tB", 1)]
    assert [(r.name, r.schedule) for r in collate.collate_new_era(catalog, lines).drugs.collect()] == [("É\r", "2")]


def test_lists_and_quoted_fields_are_read_whole(tables):
    found = collate.collate_new_era(*tables)
    items = {tuple(r) for r in found.ingredients.select("ndc", "ingredient", "amount", "unit").collect()}
    assert items == {("000010002", "X", "1", "MG"), ("000010002", "Y", "2", "G"), ("000010003", "Z", "5", "MG")}
    assert {(r.ndc, r.proprietary_name, r.schedule) for r in found.drugs.collect()} == {("000010002", None, None), ("000010003", 'B "2"', "2")}


def test_strip_ws_equals_str_strip(spark):
    texts = ["a", " a", "a ", "　a b\t", "", " ", "\x1fé ", "é", "a\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_ws("t").alias("s")).collect()
    assert all(r.s == (r.t if r.t is None else r.t.strip()) for r in rows)


def test_years_of_one_format_do_not_read_the_others(tables, monkeypatch):
    catalog, lines = tables
    expected = {tuple(r) for r in collate.collate_all(catalog, lines).drugs.where("year = 2015").collect()}
    monkeypatch.setattr(collate, "shared_rows", None)
    found = collate.collate_years(catalog.where("year = 2015"), lines, [2015])
    assert {tuple(r) for r in found.drugs.collect()} == expected != set()


def test_lines_of_some_years_are_selected_by_file_id(spark):
    files = spark.createDataFrame([(2003, 4), (2003, 6), (2015, 9)], "year int, file_id long")
    lines = spark.range(12).withColumnRenamed("id", "file_id")
    assert [r.file_id for r in lines_near(files, lines).sort("file_id").collect()] == [4, 5, 6, 9]
    assert lines_near(files.limit(0), lines).isEmpty()


def test_inferred_classes_need_no_written_drug_rows(spark, tmp_path, monkeypatch):
    store = Store()
    store.add("listings", "20030301000000", [fixed("old_listings", lookup=str(n), lblcode="12", prodcode=str(n), tradename="A") for n in (1, 2)])
    store.add("formulat", "20030301000000", [fixed("old_formulat", lookup=str(n), ai_strength="5", ai_unit="MG", active_ingred="X") for n in (1, 2)])
    store.add("drugclas", "20030301000000", [fixed("old_drugclas", lookup="1", prod_class_no="1", drug_class="C")])
    written = []
    monkeypatch.setattr(jobs, "stored", lambda df, name: written.append(name) or stored(df, name))
    found = jobs.inferred_drug_classes(spark, store.write(spark, str(tmp_path)))
    assert [tuple(r) for r in found.collect()] == [("000120002", "C", 1, 1)]
    assert written == ["ingredients"]
