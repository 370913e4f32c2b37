"""The written build: restartable, equal to the lazy jobs, refresh equals rebuild."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from rxcollate import rules
from rxcollate.plans import build
from rxcollate.plans.build import BuildPaths, build_directory, current_version, current_years, published, superseded_versions, year_status
from rxcollate.plans.refresh import refresh, refresh_from_cutoff
from rxcollate.rules import FIXED_WIDTH_LAYOUTS
from rxcollate.session import read_table
from rxcollate.operators import collate, directory
from rxcollate.sources.catalog import snapshot_catalog


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_refresh_equals_full_rebuild(spark, small_dir, tmp_out):
    files = read_table(spark, small_dir, "snapshot_files")
    lines = read_table(spark, small_dir, "snapshot_lines")
    out = os.path.join(tmp_out, "refresh")
    status = refresh_from_cutoff(spark, files, lines, out, "2012-06-01 00:00:00")
    stale = {r.year for r in status.where("stale").collect()}
    assert stale and len(stale) < 19
    full = os.path.join(tmp_out, "full")
    build_directory(spark, files, lines, full)
    assert published_tables(spark, out) == published_tables(spark, full)
    assert superseded_versions(spark, out) == []  # the first version was written by this process too


def published_tables(spark, out):
    """Every table of the current version, by plain reads."""
    paths = published(spark, out)
    tables = ("yearly_drugs", "yearly_ingredients", "quarantine", "verification", "drug_directory", "ingredient_directory")
    return {t: rows(spark.read.parquet(getattr(paths, t)).select(*sorted(spark.read.parquet(getattr(paths, t)).columns))) for t in tables}


def small_store(spark, kept=lambda f: True):
    """Three listings files of three years, one drug each, made up for the test."""
    files, lines = [], []
    for i, (year, code) in enumerate([(2001, "11"), (2003, "22"), (2007, "33")]):
        kind_lines = [listing(year, code)]
        digest = hashlib.md5(b"".join(x + b"\n" for x in kind_lines)).hexdigest()
        files.append((i, "listings", f"{year}0101000000", digest, i))
        lines += [(i, n + 1, bytearray(x)) for n, x in enumerate(kind_lines)]
    manifest = "file_id long, kind string, capture_ts string, md5 string, manifest_pos long"
    return (spark.createDataFrame([f for f in files if kept(f)], manifest),
            spark.createDataFrame(lines, "file_id long, line_no long, line binary"))


def listing(year, code):
    layout = FIXED_WIDTH_LAYOUTS["old_listings" if year < 2006 else "mid_listings"]
    values = {"lookup": code, "lblcode": code, "prodcode": "1", "tradename": "DRUG " + code}
    return "".join(values.get(name, "").ljust(width) for name, width in layout).encode()


def names(df):
    return sorted(r.proprietary_name or r.name for r in df.collect())


def test_refresh_drops_years_without_files_or_rows(spark, tmp_out):
    files, lines = small_store(spark)
    assert names(build_directory(spark, files, lines, tmp_out)) == ["DRUG 11", "DRUG 22", "DRUG 33"]
    # 2003 disappears, and the file of 2007 no longer matches its checksum.
    changed = small_store(spark, lambda f: f[0] != 1)[0].withColumn(
        "md5", F.when(F.col("file_id") == 2, "0" * 32).otherwise(F.col("md5")))
    status = {r.year: (r.stale, r.files) for r in refresh(spark, changed, lines, tmp_out).collect()}
    assert status == {2001: (False, 1), 2003: (True, 0), 2007: (True, 1)}
    assert names(spark.read.parquet(published(spark, tmp_out).drug_directory)) == ["DRUG 11"]
    assert [r.year for r in spark.read.parquet(published(spark, tmp_out).yearly_drugs).collect()] == [2001]
    # Building again on the same folder changes nothing; nor do the old years come back.
    assert names(build_directory(spark, changed, lines, tmp_out)) == ["DRUG 11"]


def test_changed_parsing_rules_make_an_era_stale(spark, tmp_out, monkeypatch):
    files, lines = small_store(spark)
    build_directory(spark, files, lines, tmp_out)
    monkeypatch.setattr(rules, "WIDE_LISTING_CAPTURES", ("20070101000000x",))
    status = {r.year: r.stale for r in year_status(current_years(spark, BuildPaths(tmp_out)), files).collect()}
    assert status == {2001: False, 2003: False, 2007: True}


def test_stopped_build_redoes_only_unfinished_years(spark, tmp_out, monkeypatch):
    files, lines = small_store(spark)
    whole = collate.shared_rows

    def stops(catalog, lines, *rest):
        if 2007 in {r.year for r in catalog.select("year").collect()}:
            raise RuntimeError("stopped")
        return whole(catalog, lines, *rest)

    monkeypatch.setattr(collate, "shared_rows", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        build_directory(spark, files, lines, tmp_out)
    monkeypatch.setattr(collate, "shared_rows", whole)
    assert current_version(spark, tmp_out) is None
    first = {r.year: r.run for r in current_years(spark, BuildPaths(tmp_out)).collect()}
    assert set(first) == {2001, 2003}
    assert names(build_directory(spark, files, lines, tmp_out)) == ["DRUG 11", "DRUG 22", "DRUG 33"]
    second = {r.year: r.run for r in current_years(spark, BuildPaths(tmp_out)).collect()}
    assert {y: second[y] for y in first} == first and 2007 in second


def test_stop_while_publishing_leaves_the_version_before(spark, tmp_out, monkeypatch):
    files, lines = small_store(spark)
    build_directory(spark, files.where("file_id < 2"), lines, tmp_out)
    version = current_version(spark, tmp_out)

    def stops(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(directory, "ingredient_directory", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        build_directory(spark, files, lines, tmp_out)
    assert current_version(spark, tmp_out) == version
    assert names(spark.read.parquet(published(spark, tmp_out).drug_directory)) == ["DRUG 11", "DRUG 22"]
    monkeypatch.undo()
    # All years are collated already; the next run only publishes them.
    assert names(build_directory(spark, files, lines, tmp_out)) == ["DRUG 11", "DRUG 22", "DRUG 33"]
    changes = spark.read.parquet(published(spark, tmp_out).changes)
    assert [(r.change, r.name, r.old_name) for r in changes.collect()] == [("added", "DRUG 33", None)]
    assert len(superseded_versions(spark, tmp_out)) == 1  # what the stopped run had begun


def test_versions_of_other_processes_stay(spark, tmp_out, monkeypatch):
    files, lines = small_store(spark)
    build_directory(spark, files.where("file_id < 2"), lines, tmp_out)
    before = published(spark, tmp_out)
    monkeypatch.setattr(build, "_made", set())
    build_directory(spark, files, lines, tmp_out)
    assert len(superseded_versions(spark, tmp_out)) == 1
    assert names(spark.read.parquet(before.drug_directory)) == ["DRUG 11", "DRUG 22"]


def test_changes_list_added_and_changed_drugs(spark):
    schema = "ndc string, name string, proprietary_name string, schedule string"
    old = spark.createDataFrame([("1", "A", None, "2"), ("2", "B", None, None), ("3", "C", "X", None)], schema)
    new = spark.createDataFrame([("1", "A", None, "2"), ("2", "B", None, "3"), ("3", "C", None, None), ("4", None, None, None)], schema)
    got = {r.ndc: (r.change, r.schedule, r.old_schedule, r.old_proprietary_name) for r in directory.directory_changes(old, new).collect()}
    assert got == {"2": ("changed", "3", None, None), "3": ("changed", None, None, "X"), "4": ("added", None, None, None)}


def test_directory_of_last_rows_equals_that_of_all_rows(spark, small_dir):
    catalog = snapshot_catalog(read_table(spark, small_dir, "snapshot_files"))
    drugs = collate.collate_all(catalog, read_table(spark, small_dir, "snapshot_lines")).drugs
    last = directory.last_rows(drugs)
    assert last.groupBy("year", "ndc").count().where("count > 1").isEmpty() and last.count() < drugs.count()
    assert rows(directory.drug_directory(last)) == rows(directory.drug_directory(drugs))
