"""Structured Streaming jobs that keep results current as snapshot files land.

Arrivals are read with ``readStream`` from a landing folder of Parquet files
holding manifest rows (``snapshot_files`` schema) or archive rows
(``capture_archives`` schema); the raw lines of a landed file are in the line
table. Every job uses ``foreachBatch`` with writes keyed by the batch id, so a
micro-batch replayed after a restart overwrites its own output instead of
adding to it: with the checkpoint, nothing is lost or repeated.

* :class:`DirectoryStream` restates every year touched by an arriving file
  (a late file of an earlier year takes its place by year and manifest
  position) and logs the restated ingredient rows.
* :func:`opioid_code_stream` reads that log as a stream and keeps per-NDC
  maxima in Spark's state store (``update`` mode): codes only rise.
* :func:`checksum_stream` and :func:`archive_stream` verify files and harvest
  archives as they arrive, writing failures to their own table as well.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxcollate.operators import classify, collate, directory
from rxcollate.plans.build import BuildPaths, write_partitioned
from rxcollate.sources import archives as archive_ops
from rxcollate.sources import catalog as catalog_ops
from rxcollate.sources import checksums
from rxcollate.sources.lines import lines_near

log = logging.getLogger("rxcollate.streaming")


def arrivals(spark: SparkSession, landing_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Stream of rows dropped into ``landing_dir`` as Parquet files, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------------ directory


class DirectoryStream:
    """Keep yearly tables, and so both directories, current as files arrive.

    State folder layout: ``arrived/`` (manifest rows seen, one folder per
    batch), ``yearly_drugs/``, ``yearly_ingredients/`` (partitioned by year),
    ``ingredient_log/`` (ingredient rows of each restated year, per batch).
    """

    def __init__(self, spark: SparkSession, lines: DataFrame, state_dir: str):
        self.spark = spark
        self.lines = lines
        self.paths = BuildPaths(state_dir)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrived_now = batch.select(*[c for c in batch.columns])
        arrived_now.write.mode("overwrite").parquet(f"{self.paths.arrived}/batch={batch_id}")
        years = [
            r.year
            for r in arrived_now.select(catalog_ops.capture_year("capture_ts").alias("year"))
            .distinct()
            .collect()
        ]  # one row per capture year touched by this batch
        if not years:
            return
        seen = self.spark.read.parquet(self.paths.arrived).drop("batch")
        seen = seen.where(catalog_ops.capture_year("capture_ts").isin(*years))
        cat = catalog_ops.snapshot_catalog(seen)
        restated = collate.collate_years(cat, lines_near(cat, self.lines), years)
        write_partitioned(restated.drugs, self.paths.yearly_drugs)
        write_partitioned(restated.ingredients, self.paths.yearly_ingredients)
        fresh = self.spark.read.parquet(self.paths.yearly_ingredients).where(F.col("year").isin(*years))
        fresh.write.mode("overwrite").parquet(f"{self.paths.ingredient_log}/batch={batch_id}")
        log.info("batch %s restated years %s", batch_id, years)

    def start(self, files_stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
        return _run(files_stream.writeStream.foreachBatch(self.process), checkpoint, once)

    def drug_directory(self) -> DataFrame:
        return directory.drug_directory(self.spark.read.parquet(self.paths.yearly_drugs))

    def ingredient_directory(self) -> DataFrame:
        return directory.ingredient_directory(self.spark.read.parquet(self.paths.yearly_ingredients))


# --------------------------------------------------------------- opioid codes


def opioid_code_stream(
    spark: SparkSession, ingredient_log: str, updates_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Per-NDC opioid and recovery maxima over the logged ingredient rows.

    Rows are de-duplicated as in the ingredient directory, coded, and rolled up
    with a stateful ``max`` per NDC; each micro-batch emits the NDCs whose
    codes changed.
    """
    schema = spark.read.parquet(ingredient_log).schema
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(ingredient_log)
    ing = directory.normalized(
        rows.select(*directory.INGREDIENT_DIRECTORY_COLUMNS),
        directory.INGREDIENT_DIRECTORY_COLUMNS,
    )
    codes = classify.opioid_classification(classify.ingredient_opioid_codes(ing))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch={batch_id}")

    writer = codes.writeStream.outputMode("update").foreachBatch(emit)
    return _run(writer, checkpoint, once)


def current_opioid_codes(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Latest codes per NDC from the emitted updates (codes only rise, so the maximum)."""
    return (
        spark.read.parquet(updates_dir)
        .groupBy("ndc")
        .agg(F.max("opioid").alias("opioid"), F.max("recovery").alias("recovery"))
    )


# ------------------------------------------------------------------ checksums


def checksum_stream(
    files_stream: DataFrame, lines: DataFrame, out_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Verify each arriving file; failures also go to ``<out_dir>/failures``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("file_id")
        own_lines = lines.join(ids, "file_id", "left_semi")
        result = checksums.verification_report(checksums.checksum_verify(batch, own_lines))
        result.write.mode("overwrite").parquet(f"{out_dir}/verified/batch={batch_id}")
        written = batch.sparkSession.read.parquet(f"{out_dir}/verified/batch={batch_id}")
        failures = written.where(F.col("status") != "ok")
        failures.write.mode("overwrite").parquet(f"{out_dir}/failures/batch={batch_id}")
        if count := failures.count():
            log.warning("%d files failed verification, listed in %s/failures/batch=%s", count, out_dir, batch_id)

    return _run(files_stream.writeStream.foreachBatch(process), checkpoint, once)


# ------------------------------------------------------------------- archives


def archive_stream(
    archives_stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Harvest each arriving archive; unreadable ones also go to ``<out_dir>/corrupt``."""
    harvested = archive_ops.archive_harvest(archives_stream)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/harvested/batch={batch_id}")
        written = batch.sparkSession.read.parquet(f"{out_dir}/harvested/batch={batch_id}")
        corrupt = archive_ops.corrupt_archives(written)
        corrupt.write.mode("overwrite").parquet(f"{out_dir}/corrupt/batch={batch_id}")
        if count := corrupt.count():
            log.warning("%d archives are unreadable, listed in %s/corrupt/batch=%s", count, out_dir, batch_id)

    return _run(harvested.writeStream.foreachBatch(process), checkpoint, once)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All per-batch outputs under ``path``, without the batch column."""
    return spark.read.parquet(path).drop("batch")
