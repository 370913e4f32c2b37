"""Checksums, archives, calendars and CSV export against brute-force or round-trip checks."""

import datetime as dt
import hashlib
import io
import json
import os
import zipfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from snapshots import Store

from rxcollate.plans.build import export_csv, read_csv_export


def brute_force_md5(lines_rows):
    by_file = defaultdict(dict)
    for fid, ln, data in lines_rows:
        by_file[fid][ln] = bytes(data)
    return {fid: hashlib.md5(b"".join(v + b"\n" for _, v in sorted(d.items()))).hexdigest()
            for fid, d in by_file.items()}


def _zip(members: dict, stub: bytes = b"") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return stub + buf.getvalue()


def _damaged(flip: bool) -> bytes:
    """A compressed archive with flipped data bytes, or with its member marked as encrypted."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("listings.txt", bytes(range(256)) * 40)
    data = bytearray(buf.getvalue())
    if flip:
        data[45:75] = bytes(255 - x for x in data[45:75])
    else:
        data[6] |= 1
        data[data.rindex(b"PK\x01\x02") + 8] |= 1
    return bytes(data)


def test_csv_round_trip(spark, tmp_out):
    # Made-up names with separators, quotes, line breaks and edge spaces.
    rows = [("000000001", 'A "B", C', None, "2"), ("000000002", " lead and trail ", "x\ny", None),
            ("000000003", None, None, None)]
    df = spark.createDataFrame(rows, "ndc string, name string, proprietary_name string, schedule string")
    path = os.path.join(tmp_out, "drugs_csv")
    export_csv(df, path)
    back = read_csv_export(spark, path, df.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path))
                   if f.endswith(".csv"))
    assert '"A ""B"", C"' in text
    assert "000000003,,," in text
