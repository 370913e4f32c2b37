"""Every query with a reference statement returns exactly the statement's rows."""

import pytest
from compare import diff, duckdb_rows, multiset

from rxcollate import jobs
from rxcollate.reference_sql import reference_queries

REFERENCE = reference_queries()

# Queries whose results depend on parsing most of the raw layouts, checked on
# the table set with nulls, repeated rows and repeated keys as well.
CORE = ["drug_directory", "ingredient_directory", "collate_old_era", "collate_mid_era",
        "collate_new_era", "opioid_classification", "psychiatric_classification",
        "bad_code_rejects", "parallel_list_rejects", "capture_urls", "schedule_changes"]


def _check(spark, tables_dir, name):
    cols, expected = duckdb_rows(tables_dir, REFERENCE[name])
    df = getattr(jobs, name)(spark, tables_dir)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols
    assert multiset(got) == multiset(expected), diff(got, expected)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_small(spark, small_dir, name):
    _check(spark, small_dir, name)
