"""Ready-made jobs over a folder of snapshot-store tables.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the Parquet tables ``snapshot_files``, ``snapshot_lines``, ``capture_lists``,
``capture_archives``, ``capture_calendars`` and ``category_entries``, and
returns a DataFrame with the job's result. Jobs over all eras store parsed rows and
the directories they use in the checkpoint folder when called. The DataFrame-level
operators they compose live in :mod:`rxcollate.operators`,
:mod:`rxcollate.sources` and :mod:`rxcollate.plans`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcollate.operators import classify, collate, directory, reports
from rxcollate.operators.collate import DRUG_COLUMNS, INGREDIENT_COLUMNS
from rxcollate.session import read_table, stored
from rxcollate.sources import catalog as catalog_ops
from rxcollate.sources import lines as line_ops


class Store:
    """Lazily loaded tables of one snapshot store and the frames derived from them.

    With ``drugs=False``, for jobs on ingredients alone, these are collated without drug rows.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, drugs: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self.drugs = drugs

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def files(self) -> DataFrame:
        return self.table("snapshot_files")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("snapshot_lines")

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog_ops.snapshot_catalog(self.files)

    @cached_property
    def collated(self) -> collate.Collated:
        return collate.collate_all(self.catalog, self.lines)

    @cached_property
    def yearly_drugs(self) -> DataFrame:
        """The yearly drug rows, stored for jobs that read them several times."""
        return stored(self.collated.drugs, "yearly-drugs")

    @cached_property
    def drug_directory(self) -> DataFrame:
        return stored(directory.drug_directory(self.yearly_drugs), "drugs")

    @cached_property
    def ingredient_directory(self) -> DataFrame:
        rows = self.collated.ingredient_rows if self.drugs else collate.ingredient_rows_alone(self.catalog, self.lines)
        return stored(directory.ingredient_directory(rows), "ingredients")

    @cached_property
    def row_codes(self) -> DataFrame:
        return classify.ingredient_opioid_codes(self.ingredient_directory)

    @cached_property
    def opioid_codes(self) -> DataFrame:
        return classify.opioid_classification(self.row_codes)

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("category_entries")

    @cached_property
    def matches(self) -> DataFrame:
        return classify.category_matches(self.categories, self.ingredient_directory)


# ------------------------------------------------------------------ catalog


def snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files with year, era, reader layout, action and path."""
    return Store(spark, tables_dir).catalog


def directory_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture years present with their era and file count."""
    return catalog_ops.directory_years(Store(spark, tables_dir).files)


def identical_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files repeating an earlier file of the same year and kind byte for byte."""
    return catalog_ops.identical_snapshots(Store(spark, tables_dir).files)


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed more than 30 days after capture."""
    return catalog_ops.late_file_report(Store(spark, tables_dir).files)


# ------------------------------------------------------------------ parsing


def product_layout_sniff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field count, layout and header flag of each product file's first line."""
    s = Store(spark, tables_dir)
    return line_ops.product_layout_sniff(s.catalog, s.lines).drop("first_line_no")


def old_drug_class_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed old-era therapeutic class lines, each line once."""
    s = Store(spark, tables_dir)
    return (
        line_ops.parse_fixed_width(s.catalog, s.lines, "old_drugclas")
        .select("file_id", "line_no", "year", "lookup", "prod_class_no", "drug_class")
        .dropDuplicates(["file_id", "line_no"])
    )


def wide_listing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines of the listings capture published with the wide layout."""
    s = Store(spark, tables_dir)
    return (
        line_ops.parse_fixed_width(s.catalog, s.lines, "mid_listings_wide")
        .drop("year", "manifest_pos")
        .dropDuplicates(["file_id", "line_no"])
    )


def bad_code_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings lines dropped for a non-numeric code segment."""
    s = Store(spark, tables_dir)
    return collate.bad_code_rejects(s.catalog, s.lines)


def parallel_list_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product lines quarantined for a missing NDC or unequal ingredient lists."""
    s = Store(spark, tables_dir)
    return collate.parallel_list_rejects(s.catalog, s.lines)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected product lines per year and reason."""
    s = Store(spark, tables_dir)
    return collate.quarantine_summary(s.catalog, s.lines)


def drug_classes_by_ndc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Therapeutic classes each NDC carried in the old-era files."""
    s = Store(spark, tables_dir)
    return reports.drug_classes_by_ndc(s.catalog, s.lines)


def source_row_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A visible total position for every collated source line."""
    s = Store(spark, tables_dir)
    return reports.source_row_order(s.catalog, s.lines)


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, repeats, blank lines, CR endings and rejected rows."""
    s = Store(spark, tables_dir)
    rejected = collate.bad_code_rejects(s.catalog, s.lines).select("file_id", "line_no").unionByName(
        collate.parallel_list_rejects(s.catalog, s.lines).select("file_id", "line_no")
    )
    return reports.file_quality_report(s.catalog, s.lines, rejected)


# ---------------------------------------------------------------- collation


def _drug_view(c: collate.Collated) -> DataFrame:
    return c.drugs.select(*DRUG_COLUMNS)


def collate_old_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly drug rows of the 2000-2005 files."""
    s = Store(spark, tables_dir)
    return _drug_view(collate.collate_old_era(s.catalog, s.lines))


def collate_mid_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly drug rows with schedules of the 2006-2010 files."""
    s = Store(spark, tables_dir)
    return _drug_view(collate.collate_mid_era(s.catalog, s.lines))


def collate_new_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly drug rows of the 2011-2018 product files."""
    s = Store(spark, tables_dir)
    return _drug_view(collate.collate_new_era(s.catalog, s.lines))


def yearly_ingredient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly ingredient rows of all eras."""
    return Store(spark, tables_dir).collated.ingredients.select(*INGREDIENT_COLUMNS)


def drug_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known name, proprietary name and schedule of every NDC."""
    return Store(spark, tables_dir).drug_directory


def ingredient_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ingredient record ever listed."""
    return Store(spark, tables_dir, drugs=False).ingredient_directory


def ndc_listing_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last listed year of every NDC."""
    return directory.ndc_listing_years(Store(spark, tables_dir).collated.drugs)


def discontinued_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCs no longer listed in the latest year, with their last known names."""
    s = Store(spark, tables_dir)
    return directory.discontinued_drugs(s.yearly_drugs, s.drug_directory)


def schedule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of an NDC's schedule between consecutive rows."""
    return directory.schedule_changes(Store(spark, tables_dir).collated.drugs)


def name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCs listed under more than one name."""
    return directory.name_changes(Store(spark, tables_dir).collated.drugs)


def labeler_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCs and ingredient records per labeler code."""
    s = Store(spark, tables_dir)
    return directory.labeler_product_counts(s.drug_directory, s.ingredient_directory)


def ingredient_sets_per_ndc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted ingredient-name list of every NDC."""
    return directory.ingredient_sets_per_ndc(Store(spark, tables_dir, drugs=False).ingredient_directory)


def era_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug rows, distinct NDCs and ingredient rows per year."""
    c = Store(spark, tables_dir).collated
    return directory.era_row_counts(c.drugs, c.ingredients)


def ndc_lineage_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDC groups linked through a shared lookup within a year."""
    from rxcollate.operators import lineage

    s = Store(spark, tables_dir)
    return lineage.ndc_lineage_components(s.catalog, s.lines)


# ------------------------------------------------------------ classification


def opioid_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opioid and recovery code of every NDC with usable ingredient data."""
    return Store(spark, tables_dir, drugs=False).opioid_codes


def ingredient_opioid_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level opioid and recovery codes before the per-NDC rollup."""
    return Store(spark, tables_dir, drugs=False).row_codes


def ingredient_doses_mg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dose in mg of every ingredient record with a weight unit."""
    return classify.ingredient_doses_mg(Store(spark, tables_dir, drugs=False).ingredient_directory)


def drug_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and schedule of every NDC as periods of years."""
    return directory.drug_history(Store(spark, tables_dir).collated.drugs)


def yearly_drug_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly drug rows of all files with a correct checksum, with their source positions."""
    from rxcollate.plans.build import verified_files
    from rxcollate.sources.checksums import checksum_verify

    s = Store(spark, tables_dir)
    files = verified_files(s.files, checksum_verify(s.files, s.lines))
    drugs = collate.collate_all(catalog_ops.snapshot_catalog(files), s.lines).drugs
    return drugs.select(
        *DRUG_COLUMNS, "manifest_pos", "line_no",
        F.col("sched_manifest_pos").alias("schedule_pos"), F.col("sched_line_no").alias("schedule_line"),
    )


def opioid_drug_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opioid codes with the drug's last known names and schedule."""
    s = Store(spark, tables_dir)
    return classify.with_drug_names(s.opioid_codes, s.drug_directory)


def dual_class_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCs coded both opioid and recovery."""
    return classify.dual_class_drugs(Store(spark, tables_dir, drugs=False).opioid_codes)


def opioid_codes_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opioid code table with each NDC's rank in ascending order."""
    from rxcollate.operators.ranking import global_row_number

    codes = Store(spark, tables_dir, drugs=False).opioid_codes
    return global_row_number(codes, ["ndc"], "pos").select("pos", "ndc", "opioid", "recovery")


def recovery_drug_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery drugs with their recovery ingredients and names."""
    s = Store(spark, tables_dir)
    return classify.recovery_drug_names(s.row_codes, s.drug_directory)


def low_dose_opioid_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCs with any below-threshold opioid record and their rolled-up code."""
    s = Store(spark, tables_dir, drugs=False)
    return classify.low_dose_opioid_drugs(s.row_codes, s.opioid_codes)


def psychiatric_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category indicator rows for every category-entry match."""
    return classify.category_indicators(Store(spark, tables_dir, drugs=False).matches)


def psychiatric_flags_per_ndc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-NDC maximum of each category indicator."""
    return classify.psychiatric_flags_per_ndc(psychiatric_classification(spark, tables_dir))


def unmatched_category_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category entries matching no kept ingredient record."""
    s = Store(spark, tables_dir, drugs=False)
    return classify.unmatched_category_entries(s.categories, s.ingredient_directory)


def category_drug_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category matches with the drug's last known names."""
    s = Store(spark, tables_dir)
    return classify.category_drug_matches(s.matches, s.drug_directory)


# ------------------------------------------------------------------ reports


def unit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each unit among the opioid classifier's records."""
    return reports.unit_counts(Store(spark, tables_dir, drugs=False).row_codes)


def top_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 commonest units among the opioid classifier's records."""
    return reports.top_units(reports.unit_counts(Store(spark, tables_dir, drugs=False).row_codes))


def opioid_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCs per opioid code and per recovery code."""
    return reports.code_counts(Store(spark, tables_dir, drugs=False).opioid_codes)


def distinct_ndc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct NDCs in the ingredient directory and each classifier's kept rows."""
    s = Store(spark, tables_dir, drugs=False)
    return reports.distinct_ndc_counts(s.ingredient_directory, s.matches)


def opioid_filter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning step of the opioid classifier."""
    return reports.opioid_filter_funnel(Store(spark, tables_dir, drugs=False).ingredient_directory)


def psychiatric_filter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning step of the psychiatric classifier."""
    return reports.psychiatric_filter_funnel(Store(spark, tables_dir, drugs=False).ingredient_directory)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows and entries per category."""
    s = Store(spark, tables_dir, drugs=False)
    return reports.category_counts(s.matches, s.categories)


def category_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows per category and proprietary name."""
    s = Store(spark, tables_dir)
    return reports.category_name_counts(classify.category_drug_matches(s.matches, s.drug_directory))


def top_names_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten commonest proprietary names per category."""
    return reports.top_names_per_category(category_name_counts(spark, tables_dir))


def ordered_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five ingredient records in (ndc, ingredient, amount, unit) order."""
    return reports.ordered_preview(Store(spark, tables_dir, drugs=False).ingredient_directory)


# ------------------------------------------------------------------ approx


def approx_ndc_count_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct NDCs listed per year."""
    return reports.approx_ndc_count_per_year(Store(spark, tables_dir).collated.drugs)


def approx_top_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient names holding at least 1% of the ingredient records."""
    return reports.frequent_ingredients(Store(spark, tables_dir, drugs=False).ingredient_directory)


def opioid_dose_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile mg dose per opioid ingredient family."""
    return reports.opioid_dose_quantiles(Store(spark, tables_dir, drugs=False).row_codes)


# ---------------------------------------------------------- checksums, archives


def checksum_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest file's content checked against its recorded MD5."""
    from rxcollate.sources import checksums

    s = Store(spark, tables_dir)
    return checksums.verification_report(checksums.checksum_verify(s.files, s.lines))


def checksum_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, capture time, MD5, line count and size of every landed file."""
    from rxcollate.sources import checksums

    s = Store(spark, tables_dir)
    return checksums.checksum_manifest(s.files, s.lines)


def archive_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known snapshot members of every fetched archive; unreadable archives flagged."""
    from rxcollate.sources import archives

    return archives.archive_harvest(Store(spark, tables_dir).table("capture_archives"))


# ----------------------------------------------------------------- captures


def capture_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean capture times from the per-source capture lists."""
    from rxcollate.sources import captures

    return captures.capture_list_scan(Store(spark, tables_dir).table("capture_lists"))


def capture_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay URL and landing path of every listed capture."""
    from rxcollate.sources import captures

    return captures.capture_urls(
        captures.capture_list_scan(Store(spark, tables_dir).table("capture_lists"))
    )


def pending_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed captures not fetched yet."""
    from rxcollate.sources import captures

    s = Store(spark, tables_dir)
    listed = captures.capture_list_scan(s.table("capture_lists"))
    return captures.pending_captures(listed, s.table("capture_archives"))


def capture_calendar_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable capture times from stored calendar responses."""
    from rxcollate.sources import captures

    return captures.capture_calendar_flatten(Store(spark, tables_dir).table("capture_calendars"))


def capture_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known capture: in a calendar, in a list, archived, landed."""
    from rxcollate.sources import captures

    s = Store(spark, tables_dir)
    return captures.capture_reconciliation(
        captures.capture_calendar_flatten(s.table("capture_calendars")),
        captures.capture_list_scan(s.table("capture_lists")),
        s.table("capture_archives"),
        s.files,
    )


# ------------------------------------------------------ written, end-to-end jobs


def build_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build into a fresh folder under the shared folder; the drug directory."""
    from rxcollate.plans.build import build_directory as build
    from rxcollate.session import new_work_dir

    s = Store(spark, tables_dir)
    return build(spark, s.files, s.lines, new_work_dir(spark, "build"))


def yearly_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the yearly drug and ingredient tables partitioned by year; the ingredient rows."""
    from rxcollate.plans.build import BuildPaths, write_partitioned
    from rxcollate.session import new_work_dir

    s = Store(spark, tables_dir)
    paths = BuildPaths(new_work_dir(spark, "yearly"))
    write_partitioned(s.collated.drugs, paths.yearly_drugs)
    write_partitioned(s.collated.ingredients, paths.yearly_ingredients)
    return spark.read.parquet(paths.yearly_ingredients).select(*INGREDIENT_COLUMNS)


def directory_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export both directories as CSV; the drug directory rows as read back."""
    from rxcollate.operators.directory import DIRECTORY_COLUMNS, INGREDIENT_DIRECTORY_COLUMNS
    from rxcollate.plans.build import export_csv, read_csv_export
    from rxcollate.session import new_work_dir

    s = Store(spark, tables_dir)
    root = new_work_dir(spark, "export")
    export_csv(s.drug_directory.select(*DIRECTORY_COLUMNS), f"{root}/drugs_csv")
    export_csv(
        s.ingredient_directory.select(*INGREDIENT_DIRECTORY_COLUMNS), f"{root}/ingredients_csv"
    )
    return read_csv_export(spark, f"{root}/drugs_csv", DIRECTORY_COLUMNS)


# Files landed after this time are treated as new since the previous build.
DEFAULT_REFRESH_CUTOFF = "2014-01-01 00:00:00"


def incremental_year_refresh(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_REFRESH_CUTOFF
) -> DataFrame:
    """Build from files landed by ``cutoff``, refresh with all files; per-year staleness."""
    from rxcollate.plans.refresh import refresh_from_cutoff
    from rxcollate.session import new_work_dir

    s = Store(spark, tables_dir)
    return refresh_from_cutoff(spark, s.files, s.lines, new_work_dir(spark, "refresh"), cutoff)


def publish_directory_update(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_REFRESH_CUTOFF) -> DataFrame:
    """Publish the directory of the files landed by ``cutoff``, then one of all files; the
    NDCs that the second version adds or changes."""
    from rxcollate.plans.refresh import publish_update
    from rxcollate.session import new_work_dir

    s = Store(spark, tables_dir)
    return publish_update(spark, s.files, s.lines, new_work_dir(spark, "publish"), cutoff)


def archives_to_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the snapshot files of all fetched archives and build the directories from them."""
    from rxcollate.session import new_work_dir
    from rxcollate.sources.landing import land_archives

    store = new_work_dir(spark, "archives")
    land_archives(read_table(spark, tables_dir, "capture_archives"), store)
    return build_directory(spark, store)


def input_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one table of all archives, calendars, files and lines that could not be used."""
    from rxcollate.operators.rejects import input_rejects as rejects
    from rxcollate.session import new_work_dir

    s, path = Store(spark, tables_dir), new_work_dir(spark, "rejects")
    rejects(s.table("capture_archives"), s.table("capture_calendars"), s.files, s.lines).write.parquet(path)
    return spark.read.parquet(path)


def inferred_drug_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual therapeutic class of drugs with the same ingredients, where none was published."""
    s = Store(spark, tables_dir)
    drugs = directory.drug_directory(s.collated.drugs)  # not stored, since only its NDCs are read
    return classify.inferred_drug_classes(
        reports.drug_classes_by_ndc(s.catalog, s.lines), directory.ingredient_sets_per_ndc(s.ingredient_directory), drugs)
