"""The snapshot manifest: which landed file belongs to which year, era and reader.

The manifest (``snapshot_files``) is one row per landed file. Everything here
works on it alone, so it is small next to the line table; it still is never
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcollate.functions.units import literal_map
from rxcollate.rules import ERA_BOUNDS, ERA_KIND_LAYOUTS, WIDE_LISTING_CAPTURES


def capture_year(capture_ts: Column | str = "capture_ts") -> Column:
    """Year of a 14-digit ``yyyyMMddHHmmss`` capture time."""
    c = F.col(capture_ts) if isinstance(capture_ts, str) else capture_ts
    return F.substring(c, 1, 4).cast("int")


def era_of(year: Column, bounds=ERA_BOUNDS, strict: bool = True) -> Column:
    """Era name for a capture year; an unknown year raises when ``strict``."""
    expr = None
    for name, lo, hi in bounds:
        cond = year.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if strict:
        return expr.otherwise(
            F.raise_error(F.concat(F.lit("capture year outside every era: "), year.cast("string")))
        )
    return expr


def snapshot_catalog(
    files: DataFrame,
    bounds=ERA_BOUNDS,
    era_layouts: Mapping[str, Mapping[str, str | None]] = ERA_KIND_LAYOUTS,
    wide_captures: Iterable[str] = WIDE_LISTING_CAPTURES,
    strict: bool = True,
) -> DataFrame:
    """Catalog every manifest row with its year, era, reader layout and action.

    ``action`` is ``read`` for files a collate job parses and ``skip`` for kinds
    an era ignores; a kind an era does not know raises (unless ``strict`` is
    False, when its action is ``error``).
    """
    wide = list(wide_captures)
    routes = {
        f"{era}:{kind}": (layout if layout is not None else "")
        for era, kinds in era_layouts.items()
        for kind, layout in kinds.items()
    }
    year = capture_year("capture_ts")
    era = era_of(year, bounds, strict)
    route = F.try_element_at(literal_map(routes), F.concat(F.col("era"), F.lit(":"), F.col("kind")))
    unknown = F.concat(F.lit("unexpected file kind for its era: "), F.col("kind"), F.lit(" "),
                       F.col("capture_ts"))
    layout = (
        F.when((route == "mid_listings") & F.col("capture_ts").isin(*wide), F.lit("mid_listings_wide"))
        .when(route == "", F.lit(None).cast("string"))
        .otherwise(route)
    )
    action = (
        F.when(route.isNull(), F.raise_error(unknown) if strict else F.lit("error"))
        .when(route == "", F.lit("skip"))
        .otherwise(F.lit("read"))
    )
    return (
        files.withColumn("year", year)
        .withColumn("era", era)
        .withColumn("layout", layout)
        .withColumn("action", action)
        .withColumn("path", F.concat(F.col("kind"), F.lit("/"), F.col("capture_ts"), F.lit(".txt")))
        .select("file_id", "kind", "capture_ts", "year", "era", "layout", "action", "path",
                "manifest_pos")
    )


def directory_years(files: DataFrame, bounds=ERA_BOUNDS) -> DataFrame:
    """Capture years present, ascending, with their era and number of files."""
    return (
        files.groupBy(capture_year("capture_ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("files"))
        .withColumn("era", era_of(F.col("year"), bounds))
        .select("year", "era", "files")
        .orderBy("year")
    )


def identical_snapshots(files: DataFrame) -> DataFrame:
    """Mark files that repeat an earlier file of the same year and kind byte for byte.

    Files group by (year, kind, lower-cased MD5); the first file of a group is
    the one with the lowest manifest position.
    """
    group = Window.partitionBy("year", "kind", "md5")
    return (
        files.select(
            "file_id",
            capture_year("capture_ts").alias("year"),
            "kind",
            F.lower("md5").alias("md5"),
            "manifest_pos",
        )
        .withColumn("first_file_id", F.min_by("file_id", "manifest_pos").over(group))
        .withColumn("copies", F.count(F.lit(1)).over(group))
        .withColumn("is_copy", F.col("file_id") != F.col("first_file_id"))
        .select("file_id", "year", "kind", "md5", "first_file_id", "is_copy", "copies")
    )


def capture_time(capture_ts: Column | str = "capture_ts") -> Column:
    """Capture time as a timestamp without time zone."""
    c = F.col(capture_ts) if isinstance(capture_ts, str) else capture_ts
    return F.to_timestamp_ntz(c, F.lit("yyyyMMddHHmmss"))


def late_file_report(files: DataFrame, lag_days: int = 30) -> DataFrame:
    """Files landed more than ``lag_days`` after their capture time."""
    seconds = F.timestamp_diff("MICROSECOND", capture_time("capture_ts"), F.col("landed_at")) / 1e6
    return (
        files.withColumn("_secs", seconds)
        .where(F.col("_secs") > F.lit(lag_days * 86400))
        .select(
            "file_id",
            "kind",
            capture_year("capture_ts").alias("year"),
            "capture_ts",
            "landed_at",
            F.floor(F.col("_secs") / F.lit(86400)).cast("long").alias("delay_days"),
        )
    )
