"""Reports over the directories and classifiers, returned as DataFrames.

Counts are aggregations with map-side partial aggregation; top-k reports use
``orderBy().limit()`` (TakeOrderedAndProject) or a per-group window limited
by rank (planned as a WindowGroupLimit before the shuffle).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxcollate.functions.codes import nine_digit
from rxcollate.functions.text import strip_ws, trim_field
from rxcollate.functions.units import mg_factor
from rxcollate.operators.collate import OLD_LISTINGS, kept_listings_of, shared_rows
from rxcollate.operators.ranking import global_row_number
from rxcollate.rules import MG_FACTORS


def unit_counts(row_codes: DataFrame) -> DataFrame:
    """Rows per distinct non-null (stripped) unit among the opioid classifier's records."""
    return (
        row_codes.where(F.col("unit").isNotNull())
        .groupBy("unit")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_units(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` commonest units, ties by unit ascending, ranked 1..k."""
    top = counts.orderBy(F.desc("count"), F.asc("unit")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("unit"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "unit", "count")


def code_counts(codes: DataFrame) -> DataFrame:
    """NDCs per value of each code column, as (flag, value, ndcs) rows."""
    long = codes.select(
        F.inline(
            F.array(
                F.struct(F.lit("opioid").alias("flag"), F.col("opioid").alias("value")),
                F.struct(F.lit("recovery").alias("flag"), F.col("recovery").alias("value")),
            )
        )
    )
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("flag", "value")
        .agg(F.count(F.lit(1)).alias("ndcs"))
        .select("flag", F.col("value").cast("int").alias("value"), "ndcs")
    )


def distinct_ndc_counts(ingredients: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct NDCs per scope: all ingredient records (NULL counted as a value),
    the opioid classifier's kept records, and the psychiatric matches."""
    opioid_kept = (
        nine_digit("ndc")
        & F.col("ingredient").isNotNull()
        & (F.col("ingredient") != "")
        & F.col("amount").isNotNull()
    )
    ing = ingredients.agg(
        (F.count_distinct("ndc") + F.max(F.col("ndc").isNull().cast("long"))).alias("ingredients"),
        F.count_distinct(F.when(opioid_kept, F.col("ndc"))).alias("opioid"),
    )
    psy = matches.agg(F.count_distinct("ndc").alias("psychiatric_matched"))
    first = ing.select(
        F.inline(
            F.array(
                F.struct(F.lit("ingredients").alias("scope"),
                         F.coalesce("ingredients", F.lit(0)).cast("long").alias("ndcs")),
                F.struct(F.lit("opioid").alias("scope"), F.col("opioid").cast("long").alias("ndcs")),
            )
        )
    )
    second = psy.select(
        F.lit("psychiatric_matched").alias("scope"),
        F.col("psychiatric_matched").cast("long").alias("ndcs"),
    )
    return first.unionByName(second)


def _funnel(ingredients: DataFrame, stages: list[tuple[str, object]]) -> DataFrame:
    aggs = [F.count_if(cond).alias(f"s{i}") for i, (_, cond) in enumerate(stages)]
    row = ingredients.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).cast("int").alias("stage_no"),
                        F.lit(name).alias("stage"),
                        F.col(f"s{i}").cast("long").alias("rows"),
                    )
                    for i, (name, _) in enumerate(stages)
                ]
            )
        )
    )


def opioid_filter_funnel(ingredients: DataFrame, factors: Mapping[str, float] = MG_FACTORS) -> DataFrame:
    """Rows left after each cleaning step of the opioid classifier, in one pass."""
    s2 = nine_digit("ndc")
    s3 = s2 & F.col("ingredient").isNotNull() & (F.col("ingredient") != "")
    s4 = s3 & F.col("amount").isNotNull()
    s5 = s4 & mg_factor(strip_ws("unit"), factors).isNull()
    return _funnel(
        ingredients,
        [("total", F.lit(True)), ("nine_digit_ndc", s2), ("has_ingredient", s3),
         ("has_amount", s4), ("no_weight_unit", s5)],
    )


def psychiatric_filter_funnel(ingredients: DataFrame) -> DataFrame:
    """Rows left after each cleaning step of the psychiatric classifier, in one pass."""
    s2 = nine_digit("ndc")
    s3 = s2 & F.col("ingredient").isNotNull() & (F.col("ingredient") != "")
    return _funnel(
        ingredients, [("total", F.lit(True)), ("nine_digit_ndc", s2), ("has_ingredient", s3)]
    )


def category_counts(matches: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: match rows with a NDC (repeats counted) and category entries."""
    m = matches.groupBy("category").agg(F.count("ndc").alias("matches"))
    e = categories.groupBy("category").agg(F.count(F.lit(1)).alias("entries"))
    return e.join(m, "category", "left").select(
        "category", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "entries"
    )


def category_name_counts(drug_matches: DataFrame) -> DataFrame:
    """Match rows per (category, proprietary name), leaving out NULL names."""
    return (
        drug_matches.where(F.col("proprietary_name").isNotNull())
        .groupBy("category", "proprietary_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_names_per_category(name_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest names per category, ties by name ascending."""
    w = Window.partitionBy("category").orderBy(F.desc("n"), F.asc("proprietary_name"))
    return (
        name_counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "proprietary_name", "n")
    )


def ordered_preview(ingredients: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` ingredient records ordered by all columns (NULLs first)."""
    order = [F.asc_nulls_first(c) for c in ("ndc", "ingredient", "amount", "unit")]
    top = ingredients.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "ndc", "ingredient", "amount", "unit",
    )


# ------------------------------------------------------------------ approx


def approx_ndc_count_per_year(yearly_drugs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null NDCs per year."""
    return yearly_drugs.groupBy("year").agg(
        F.approx_count_distinct("ndc", rsd).cast("double").alias("ndcs_estimate")
    )


def frequent_ingredients(ingredients: DataFrame, share: float = 0.01) -> DataFrame:
    """Ingredient names holding at least ``share`` of the records with a name.

    Counts are exact (partial per-name counts before the shuffle); the total
    is a scalar subquery, so nothing is collected.
    """
    named = ingredients.where(F.col("ingredient").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    return (
        named.groupBy("ingredient")
        .agg(F.count(F.lit(1)).alias("count_estimate"))
        .where(F.col("count_estimate") >= total * F.lit(share))
    )


def opioid_dose_quantiles(row_codes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of mg per opioid first word.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    first word holding most rows is still combined map-side.
    """
    q = F.percentile_approx("mg", [0.5, 0.9], accuracy)
    return (
        row_codes.where(F.col("mg").isNotNull() & (F.col("opioid") != 0))
        .groupBy("firstword")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("firstword", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# --------------------------------------------------------- source bookkeeping


def drug_classes_by_ndc(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Old-era therapeutic classes per NDC, with first and last year seen.

    A class counts for the NDCs listed with its lookup in the same year.
    """
    rows = shared_rows(catalog, lines, ("old_listings", "old_drugclas"))
    classes = rows.where(F.col("part") == "old_drugclas").select(
        "year", "lk", "drug_class"
    ).distinct()
    codes = kept_listings_of(rows, OLD_LISTINGS).select("year", "lk", "ndc").distinct()
    return (
        classes.join(codes, ["year", "lk"])
        .groupBy("ndc", "drug_class")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )


def source_row_order(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct line of the collated files with its global position ``seq``."""
    files = catalog.where((F.col("action") == "read") & (F.col("layout") != "old_drugclas"))
    keyed = lines.select("file_id", "line_no").join(
        files.select("file_id", "year", "manifest_pos"), "file_id"
    )
    order = ["year", "manifest_pos", "line_no"]
    return global_row_number(
        keyed, order, "seq", distinct_on=["year", "manifest_pos", "line_no", "file_id"]
    ).select("file_id", "line_no", "year", "manifest_pos", "seq")


def file_quality_report(catalog: DataFrame, lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per manifest file: distinct lines, repeated copies, blank and CR-ended lines,
    and lines rejected at parsing. Files without lines get zeros."""
    text = F.col("line").cast("string")
    per_line = lines.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max((trim_field(text) == "").cast("int")).alias("_blank"),
        F.max(text.endswith("\r").cast("int")).alias("_cr"),
    )
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_copies") - 1).alias("repeated"),
        F.sum("_blank").alias("blank"),
        F.sum("_cr").alias("cr_lines"),
    )
    rej = rejected.groupBy("file_id").agg(F.count_distinct("line_no").alias("rejected"))
    zero = F.lit(0).cast("long")
    return (
        catalog.select("file_id", "kind", "year")
        .join(per_file, "file_id", "left")
        .join(rej, "file_id", "left")
        .select(
            "file_id",
            "kind",
            "year",
            *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
              for c in ("lines", "repeated", "blank", "cr_lines", "rejected")],
        )
    )
