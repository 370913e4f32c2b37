"""Reports on classes, files, captures and doses, on small made-up stores."""

from snapshots import Store, fixed

from rxcollate import jobs
from rxcollate.operators import directory, reports
from rxcollate.sources.catalog import snapshot_catalog


def test_drug_classes_follow_the_lookup_of_the_same_year(spark):
    store = Store()
    for year, lookup in ((2001, "A"), (2003, "A"), (2004, "B")):
        store.add("listings", f"{year}0101000000", [fixed("old_listings", lookup=lookup, lblcode=1, prodcode=2, tradename="x")])
        store.add("drugclas", f"{year}0101000000", [fixed("old_drugclas", lookup="A", prod_class_no=7, drug_class="PAIN")] * 2)
    files, lines = store.frames(spark)
    found = reports.drug_classes_by_ndc(snapshot_catalog(files), lines)
    assert [tuple(r) for r in found.select("ndc", "drug_class", "first_year", "last_year").collect()] == [("000010002", "PAIN", 2001, 2003)]


def test_ingredient_sets_are_sorted_and_distinct(spark):
    rows = [("1", "B", "5", "MG"), ("1", "A", "5", "MG"), ("1", "B", "6", "MG"), ("2", None, "1", "MG"), (None, "C", "1", "MG")]
    found = directory.ingredient_sets_per_ndc(spark.createDataFrame(rows, "ndc string, ingredient string, amount string, unit string"))
    assert [tuple(r) for r in found.collect()] == [("1", ["A", "B"], 3)]


def test_file_quality_counts_lines_once(spark, tmp_out):
    store = Store()
    good, bad = (fixed("old_listings", lookup="A", lblcode=c, prodcode=2, tradename="x") for c in ("1", "*1"))
    store.add("listings", "20010101000000", [good + "\r", bad, " "])
    store.add("listings", "20020101000000", [])
    store.lines.append(store.lines[1])  # the bad line is delivered twice
    found = jobs.file_quality_report(spark, store.write(spark, tmp_out))
    columns = ("file_id", "lines", "repeated", "blank", "cr_lines", "rejected")
    assert sorted(tuple(r) for r in found.select(*columns).collect()) == [(1, 3, 1, 1, 1, 1), (2, 0, 0, 0, 0, 0)]
