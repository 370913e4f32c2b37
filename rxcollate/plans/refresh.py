"""Incremental refresh of a directory build when files land late or change.

A year is stale when its set of manifest rows or the parsing rules of its era
differ from what the folder was built with, or when its files disappeared. Only
stale years are read and collated again; the directories are then recombined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcollate.plans.build import BuildPaths, build_directory, current_years, published, year_status
from rxcollate.session import cut_lineage


def refresh(spark: SparkSession, files: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Bring a build output up to date with ``files``; returns (year, stale, files)."""
    status = year_status(current_years(spark, BuildPaths(out_dir)), files)
    status = cut_lineage(status.select("year", "stale", "files"))  # as it was before the build
    build_directory(spark, files, lines, out_dir)
    return status


def refresh_from_cutoff(
    spark: SparkSession, files: DataFrame, lines: DataFrame, out_dir: str, cutoff: str
) -> DataFrame:
    """Build from the files landed by ``cutoff``, then refresh with all files."""
    previous = files.where(F.col("landed_at") <= F.to_timestamp_ntz(F.lit(cutoff)))
    build_directory(spark, previous, lines, out_dir)
    return refresh(spark, files, lines, out_dir)


def publish_update(spark: SparkSession, files: DataFrame, lines: DataFrame, out_dir: str, cutoff: str) -> DataFrame:
    """Publish the files landed by ``cutoff``, then a version with all files; returns the
    NDCs that the new version adds or changes."""
    refresh_from_cutoff(spark, files, lines, out_dir, cutoff)
    return spark.read.parquet(published(spark, out_dir).changes)
