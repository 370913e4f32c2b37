"""The whole directory build as a restartable batch job that publishes versions, and the CSV export.

Layout of an output folder::

    published/                        one row per finished version; the last is the current one
    versions/V/verification/          checksum status of every file
    versions/V/yearly_drugs/year=Y/   yearly drug rows with their source positions
    versions/V/yearly_ingredients/year=Y/
    versions/V/quarantine/year=Y/     product lines rejected at parsing
    versions/V/drug_directory/        last known row of every NDC
    versions/V/ingredient_directory/  every distinct ingredient record
    versions/V/changes/               NDCs added or changed since the version before
    work/                             collated years, kept for the next version, and the
                                      last row of every NDC in each of them

Every version is whole: a plain read of its tables equals a full rebuild. It becomes
current when its row in ``published`` appears, which one new file does; until then, and
after a stop, readers keep the version before. A run collates only years that are not up
to date, and records them in ``work`` as they are finished, so a restart goes on from
there. The same job therefore builds a fresh folder and brings an existing one up to date.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcollate import rules
from rxcollate.operators import collate, directory
from rxcollate.session import cut_lineage, read_parquet_or_none, stored
from rxcollate.sources import catalog as catalog_ops
from rxcollate.sources import checksums
from rxcollate.sources.lines import lines_near

BUILT_YEARS_SCHEMA = "run string, year int, signature string"


@dataclass(frozen=True)
class BuildPaths:
    """Folders of one build output."""

    root: str

    @property
    def work(self) -> BuildPaths:
        return BuildPaths(f"{self.root.rstrip('/')}/work")

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by year, replacing only the years it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .format(fmt)
        .save(path)
    )


def verified_files(files: DataFrame, verification: DataFrame, skip_copies: bool = True) -> DataFrame:
    """Manifest rows whose content matched their MD5; byte-identical later copies
    of a file of the same year and kind are left out (reading them again
    cannot change the result, since only first occurrences keep positions)."""
    ok = files.join(
        verification.where(F.col("status") == "ok").select("file_id"), "file_id", "left_semi"
    )
    if not skip_copies:
        return ok
    firsts = catalog_ops.identical_snapshots(ok).where(~F.col("is_copy")).select("file_id")
    return ok.join(firsts, "file_id", "left_semi")


# ------------------------------------------------------------ what is built


def era_rules_digest(era: str) -> str:
    """Digest of an era's parsing rules and of the tables kept per year; it changes when one of them does."""
    layouts = {k: v for k, v in rules.FIXED_WIDTH_LAYOUTS.items() if k.startswith(era)}
    used = [rules.ERA_KIND_LAYOUTS[era], layouts, rules.NULL_TOKENS, rules.SCHEDULE_CODES, YEARLY_TABLES, YEARLY_STATES]
    if era == "mid":
        used.append(rules.WIDE_LISTING_CAPTURES)
    if era == "new":
        used += [rules.PRODUCT_POSITIONS, rules.PRODUCT_HEADER_FIELDS]
    return hashlib.md5(repr(used).encode()).hexdigest()


def year_signatures(files: DataFrame) -> DataFrame:
    """Per capture year: a signature of its set of manifest rows and parsing rules, and
    the number of its files."""
    year = catalog_ops.capture_year("capture_ts")
    row = F.xxhash64("kind", "capture_ts", F.lower("md5"), "manifest_pos").cast("decimal(38,0)")
    digest = F.lit("unknown")
    for era, first, last in rules.ERA_BOUNDS:
        digest = F.when(F.col("year").between(first, last), era_rules_digest(era)).otherwise(digest)
    distinct = files.select(year.alias("year"), row.alias("_row")).groupBy("year", "_row").agg(F.count(F.lit(1)).alias("_n"))
    return distinct.groupBy("year").agg(
        F.concat_ws(":", F.count(F.lit(1)), F.sum("_row"), F.first(digest)).alias("signature"),
        F.sum("_n").alias("files"),
    )


def current_years(spark: SparkSession, paths: BuildPaths) -> DataFrame:
    """(year, run, signature) of every year as recorded last; a NULL signature marks a
    year without files. Empty for a fresh folder."""
    recorded = read_parquet_or_none(spark, paths.work.built_years)
    if recorded is None:
        recorded = spark.createDataFrame([], BUILT_YEARS_SCHEMA)
    return recorded.groupBy("year").agg(F.max_by(F.struct("run", "signature"), "run").alias("_last")).select("year", "_last.*")


def year_status(known: DataFrame, files: DataFrame) -> DataFrame:
    """Compare built years with a manifest: (year, stale, files, signature)."""
    before = known.where("signature IS NOT NULL").select("year", F.col("signature").alias("_before"))
    now = year_signatures(files)
    return before.join(now, "year", "full").select(
        "year",
        (~F.col("_before").eqNullSafe(F.col("signature"))).alias("stale"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        "signature",
    )


# ------------------------------------------------------------------ building

POSITIONS = "manifest_pos long, line_no long, sched_manifest_pos long, sched_line_no long"
YEARLY_TABLES = {
    "yearly_drugs": f"year int, ndc string, name string, proprietary_name string, schedule string, {POSITIONS}",
    "yearly_ingredients": "year int, ndc string, ingredient string, amount string, unit string",
    "quarantine": "year int, file_id long, line_no long, reason string",
    "verification": "year int, file_id long, kind string, capture_ts string, expected_md5 string, actual_md5 string, manifest_pos long, status string",
}
# Kept per year in the work folder only: what the drug directory is combined from.
YEARLY_STATES = {"last_drugs": YEARLY_TABLES["yearly_drugs"]}
_made: set[str] = set()  # runs of this process; only their folders are ever removed


def new_run() -> str:
    """A name that sorts after those of earlier runs."""
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _made.add(run)
    return run


def parsed_tables(catalog: DataFrame, lines: DataFrame, years: list[int]) -> dict[str, DataFrame]:
    """The yearly rows of ``years``, which belong to one era. Its lines are parsed once;
    what several tables need comes from a stored result."""
    catalog = catalog.where(F.col("year").isin(*years))
    lines = lines_near(catalog, lines)
    if min(years) >= next(first for era, first, _ in rules.ERA_BOUNDS if era == "new"):
        products = stored(collate.product_rows(catalog, lines), "products")
        collated, rejected = collate.collate_products(products), collate.rejected_products(products)
    else:
        collated, rejected = collate.collate_stored_fixed_width(catalog, lines), None
    found = {"yearly_drugs": collated.drugs, "yearly_ingredients": collated.ingredients}
    return found if rejected is None else {**found, "quarantine": rejected}


def write_years(
    spark: SparkSession, catalog: DataFrame, lines: DataFrame, paths: BuildPaths, run: str, years: dict[int, str | None]
) -> None:
    """Collate the given years, era by era, and record each era's years when written."""
    for _, first, last in rules.ERA_BOUNDS:
        own = [y for y in years if first <= y <= last]
        if not own:
            continue
        for name, rows in parsed_tables(catalog, lines, own).items():
            rows.write.partitionBy("year").parquet(f"{getattr(paths.work, name)}/run={run}/era={first}")
        drugs = spark.read.schema(YEARLY_TABLES["yearly_drugs"]).parquet(f"{paths.work.yearly_drugs}/run={run}/era={first}")
        directory.last_rows(drugs).write.partitionBy("year").parquet(f"{paths.work.last_drugs}/run={run}/era={first}")
        done = spark.createDataFrame([(run, y, years[y]) for y in own], BUILT_YEARS_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(paths.work.built_years)


def read_yearly(spark: SparkSession, paths: BuildPaths, name: str) -> DataFrame:
    """A yearly table with the rows of each year as recorded last."""
    schema, base = (YEARLY_TABLES | YEARLY_STATES)[name], getattr(paths.work, name)
    live = current_years(spark, paths).where("signature IS NOT NULL").select("run", "year").collect()  # a row per capture year
    if not live or not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    # By schema, because a run may have written no rows at all; the condition selects folders.
    is_live = reduce(or_, [(F.col("run") == r.run) & (F.col("year") == r.year) for r in live])
    return spark.read.schema(f"{schema}, run string, era int").parquet(base).where(is_live).drop("run", "era")


def path_exists(spark: SparkSession, path: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def build_directory(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    out_dir: str,
    strict: bool = False,
    skip_copies: bool = True,
) -> DataFrame:
    """Verify and collate every year that is not up to date, publish a new version when
    there was one, and return the current drug directory.

    Years outside the eras and kinds an era does not know raise. With
    ``strict``, any file that is missing or fails its checksum stops the run
    before anything is collated. Only files of years that are not up to date are read.
    A superseded version is removed if this process wrote it; older ones are left to
    whoever keeps the folder (see :func:`superseded_versions`).
    """
    paths = BuildPaths(out_dir)
    # Fail fast on unknown years or kinds, before any heavy work.
    catalog_ops.snapshot_catalog(files).select("action").where(F.col("action") == "error").limit(1).collect()

    status = year_status(current_years(spark, paths), files).where("stale").collect()  # a row per capture year
    stale = {r.year: r.signature for r in status}
    before, run = current_version(spark, out_dir), new_run()
    if stale:
        changed = files.where(catalog_ops.capture_year("capture_ts").isin(*stale))
        own_lines = lines.join(changed.select("file_id"), "file_id", "left_semi")
        checked = checksums.checksum_verify(changed, own_lines).withColumn("year", catalog_ops.capture_year("capture_ts"))
        checked.write.partitionBy("year").parquet(f"{paths.work.verification}/run={run}/era=0")
        verification = spark.read.schema(YEARLY_TABLES["verification"]).parquet(f"{paths.work.verification}/run={run}/era=0")
        if strict:
            checksums.require_all_ok(verification)
        catalog = cut_lineage(catalog_ops.snapshot_catalog(verified_files(changed, verification, skip_copies)))
        write_years(spark, catalog, own_lines, paths, run, stale)
    if before is None or not up_to_date(spark, paths, before):
        publish(spark, paths, run, before)
    return spark.read.parquet(published(spark, out_dir).drug_directory)


# ---------------------------------------------------------------- versions


def current_version(spark: SparkSession, out_dir: str) -> str | None:
    """The version that readers should use, or None before the first is complete."""
    log = read_parquet_or_none(spark, BuildPaths(out_dir).published)
    return None if log is None else log.agg(F.max("version")).first()[0]


def published(spark: SparkSession, out_dir: str) -> BuildPaths:
    """Paths of the current version's tables, for plain reads."""
    version = current_version(spark, out_dir)
    if version is None:
        raise FileNotFoundError(f"no version has been published in {out_dir}")
    return BuildPaths(f"{out_dir.rstrip('/')}/versions/{version}")


def superseded_versions(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of earlier or unfinished versions, for whoever cleans them up."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(BuildPaths(out_dir).versions)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    current = current_version(spark, out_dir)
    return sorted(str(f.getPath()) for f in found if f.getPath().getName() != current)


def up_to_date(spark: SparkSession, paths: BuildPaths, version: str) -> bool:
    """Whether no year has been recorded after ``version`` was begun."""
    return current_years(spark, paths).where(F.col("run") > version).isEmpty()


def publish(spark: SparkSession, paths: BuildPaths, version: str, before: str | None) -> None:
    """Write all tables of a new version from the collated years, then make it current."""
    own = BuildPaths(f"{paths.versions}/{version}")
    for name in YEARLY_TABLES:
        write_table(read_yearly(spark, paths, name), getattr(own, name), "year")
    ingredients = spark.read.schema(YEARLY_TABLES["yearly_ingredients"]).parquet(own.yearly_ingredients)
    write_table(directory.drug_directory(read_yearly(spark, paths, "last_drugs")), own.drug_directory)
    write_table(directory.ingredient_directory(ingredients), own.ingredient_directory)
    latest = spark.read.parquet(own.drug_directory)
    earlier = spark.read.parquet(f"{paths.versions}/{before}/drug_directory") if before else latest.limit(0)
    write_table(directory.directory_changes(earlier, latest), own.changes)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(paths.published)
    if before in _made:
        _remove(spark, f"{paths.versions}/{before}")
    _remove_replaced_years(spark, paths)


def write_table(df: DataFrame, path: str, *partitions: str) -> None:
    """Write a new table; one without rows still has its schema."""
    empty = df.isEmpty() if partitions else False
    (df.write if empty else df.write.partitionBy(*partitions)).parquet(path)


def _remove_replaced_years(spark: SparkSession, paths: BuildPaths) -> None:
    """Remove collated years of this process that a later run has replaced."""
    live = {(r.run, r.year) for r in current_years(spark, paths).collect()}  # a row per capture year
    recorded = read_parquet_or_none(spark, paths.work.built_years)
    for row in recorded.where(F.col("run").isin(*_made)).collect() if recorded is not None else []:
        if (row.run, row.year) not in live:
            era = next(first for _, first, last in rules.ERA_BOUNDS if row.year <= last)
            for name in YEARLY_TABLES | YEARLY_STATES:
                part = 0 if name == "verification" else era
                _remove(spark, f"{getattr(paths.work, name)}/run={row.run}/era={part}/year={row.year}")


def _remove(spark: SparkSession, path: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


# ---------------------------------------------------------------- CSV export

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, order_by: str | None = "ndc") -> None:
    """Write a table as CSV with a header line: NULL as an empty field, fields with
    a comma, quote or line break double-quoted (inner quotes doubled), no trimming.

    The rows are range-partitioned on ``order_by`` and written in parallel, one
    part file per partition, each with its header; the parts in name order
    hold the rows in ``order_by`` order.
    """
    out = df.orderBy(order_by) if order_by else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read an exported CSV back with the same rules, every column as text."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return (
        spark.read.schema(schema)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"})
        .option("emptyValue", "")
        .option("multiLine", "true")
        .csv(path)
    )
