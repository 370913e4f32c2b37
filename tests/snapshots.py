"""Builders for small, made-up snapshot stores used by the tests."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from rxcollate.rules import FIXED_WIDTH_LAYOUTS

FILES_SCHEMA = (
    "file_id bigint, kind string, capture_ts string, md5 string, manifest_pos bigint, "
    "landed_at timestamp_ntz"
)
LINES_SCHEMA = "file_id bigint, line_no bigint, line binary"


def fixed(layout: str, **values) -> str:
    """One fixed-width line of ``layout`` with the given field values."""
    out = []
    for name, width in FIXED_WIDTH_LAYOUTS[layout]:
        out.append(str(values.get(name, "")).ljust(width)[:width])
    return "".join(out).rstrip()


def product_line(fields: int, **values) -> str:
    """One tab-separated product line with ``fields`` fields (16, 17 or 20)."""
    pos = {16: dict(ndc=0, proprietary_name=2, name=4, ingredient=12, amount=13, unit=14),
           17: dict(ndc=0, proprietary_name=2, name=4, ingredient=12, amount=13, unit=14, schedule=16),
           20: dict(ndc=1, proprietary_name=3, name=5, ingredient=13, amount=14, unit=15, schedule=17)}
    row = [""] * fields
    for k, v in values.items():
        row[pos[fields][k]] = v
    return "\t".join(row)


class Store:
    """Accumulates files (in manifest order) and their lines."""

    def __init__(self):
        self.files = []
        self.lines = []

    def add(self, kind: str, capture_ts: str, lines: list[str], encoding: str = "ascii",
            md5: str | None = None, landed: dt.datetime | None = None) -> int:
        file_id = len(self.files) + 1
        data = [l.encode(encoding) for l in lines]
        digest = hashlib.md5(b"".join(d + b"\n" for d in data)).hexdigest()
        landed = landed or dt.datetime.strptime(capture_ts, "%Y%m%d%H%M%S") + dt.timedelta(days=1)
        self.files.append((file_id, kind, capture_ts, md5 or digest, file_id, landed))
        for i, d in enumerate(data, start=1):
            self.lines.append((file_id, i, bytearray(d)))
        return file_id

    def frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return (spark.createDataFrame(self.files, FILES_SCHEMA),
                spark.createDataFrame(self.lines, LINES_SCHEMA))

    def write(self, spark: SparkSession, folder: str, categories=None) -> str:
        files, lines = self.frames(spark)
        files.write.mode("overwrite").parquet(f"{folder}/snapshot_files.parquet")
        lines.write.mode("overwrite").parquet(f"{folder}/snapshot_lines.parquet")
        cats = categories or [("SLEEP", "MELATONIN")]
        spark.createDataFrame(cats, "category string, ingredient string").write.mode(
            "overwrite").parquet(f"{folder}/category_entries.parquet")
        return folder
