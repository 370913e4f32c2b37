"""One table of all input that could not be used, to repair it and load it again."""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcollate.operators import collate
from rxcollate.sources.catalog import capture_year, snapshot_catalog
from rxcollate.sources.checksums import checksum_verify
from rxcollate.sources.landing import archive_files

REJECT_COLUMNS = {
    "stage": "string", "reason": "string", "year": "int", "archive_id": "long", "source": "string", "file_id": "long",
    "line_no": "long", "line": "binary",
}


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def is_json(text: str | None) -> bool:
    """Whether a text is one valid JSON value, without the NaN and Infinity that some readers take."""
    try:
        json.loads(text or "", parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False
    return True


def _rejects(rows: DataFrame, stage: str, reason: Column, *found: str) -> DataFrame:
    """``rows`` in the common columns; those not in ``found`` are NULL."""
    known = {"stage": F.lit(stage), "reason": reason, **{c: F.col(c) for c in found}}
    return rows.select(*[known.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in REJECT_COLUMNS.items()])


def input_rejects(archives: DataFrame, calendars: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every piece of input that a job would leave out, once, with its place and why.

    Damaged archives, calendar responses that are not JSON, files that are missing or fail
    their checksum, listings with a bad code, and product lines without NDC or with unequal
    lists. ``line`` has the rejected line's bytes. Lines are judged whatever the checksum
    of their file; files of unknown kinds or years are only checked as files.
    """
    corrupt = archive_files(archives).where("status != 'ok'").select("archive_id").join(archives.drop("payload"), "archive_id")
    valid = F.pandas_udf(lambda bodies: pd.Series(map(is_json, bodies), dtype=bool), "boolean")
    catalog = snapshot_catalog(files, strict=False).where("action = 'read'")
    years = catalog.select("file_id", "year")
    bad = {
        "listing": collate.bad_code_rejects(catalog, lines).select("file_id", "line_no", F.lit("bad_code").alias("reason")),
        "product": collate.parallel_list_rejects(catalog, lines).select("file_id", "line_no", "reason"),
    }
    found = [
        _rejects(corrupt.withColumn("year", capture_year("capture_ts")), "archive", F.lit("corrupt"), "year", "archive_id", "source"),
        _rejects(calendars.where(~valid("body")), "calendar", F.lit("invalid_json"), "year", "source"),
        _rejects(checksum_verify(files, lines).where("status != 'ok'").withColumn("year", capture_year("capture_ts")),
                 "file", F.col("status"), "year", "file_id"),
    ]
    for stage, rows in bad.items():
        # Only the rejected lines' bytes are fetched; a line delivered twice counts once.
        whole = lines.select("file_id", "line_no", "line").join(rows, ["file_id", "line_no"]).dropDuplicates(["file_id", "line_no"])
        found.append(_rejects(whole.join(years, "file_id"), stage, F.col("reason"), "year", "file_id", "line_no", "line"))
    return reduce(DataFrame.unionByName, found)
