"""Combine the yearly rows of all eras into the two directories, and views of them.

* drug directory: the whole last row of every NDC in source order (year,
  manifest position of the first occurrence, line, then schedule line);
* ingredient directory: every distinct ingredient record ever listed.

Both are one shuffle on their key with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcollate.functions.codes import strict_nine_digit
from rxcollate.operators.collate import normalized
from rxcollate.rules import NULL_TOKENS

DIRECTORY_COLUMNS = ("ndc", "name", "proprietary_name", "schedule")
INGREDIENT_DIRECTORY_COLUMNS = ("ndc", "ingredient", "amount", "unit")


def source_order() -> Column:
    """Sortable position of a yearly drug row."""
    return F.struct("year", "manifest_pos", "line_no", "sched_manifest_pos", "sched_line_no")


def drug_directory(yearly_drugs: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """One row per NDC: the last yearly row in source order, taken whole.

    A later NULL replaces an earlier value (no per-column ``ignorenulls``).
    """
    rows = normalized(yearly_drugs, ("name", "proprietary_name", "schedule"), tokens)
    last = F.max_by(F.struct("name", "proprietary_name", "schedule"), source_order())
    return (
        rows.where(F.col("ndc").isNotNull())
        .groupBy("ndc")
        .agg(last.alias("_last"))
        .select("ndc", "_last.name", "_last.proprietary_name", "_last.schedule")
    )


def last_rows(yearly_drugs: DataFrame) -> DataFrame:
    """The last row of every NDC in each year, whole and with its position.

    The drug directory of these rows equals that of all yearly rows, so years can be
    reduced one by one and combined later.
    """
    others = [c for c in yearly_drugs.columns if c not in ("year", "ndc")]
    last = F.max_by(F.struct(*others), source_order())
    return yearly_drugs.where(F.col("ndc").isNotNull()).groupBy("year", "ndc").agg(last.alias("_last")).select("year", "ndc", "_last.*")


def ingredient_directory(yearly_ingredients: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Every distinct (ndc, ingredient, amount, unit) over all years, compared as text."""
    return normalized(
        yearly_ingredients.select(*INGREDIENT_DIRECTORY_COLUMNS),
        INGREDIENT_DIRECTORY_COLUMNS,
        tokens,
    ).distinct()


def directory_changes(earlier: DataFrame, latest: DataFrame) -> DataFrame:
    """NDCs that ``latest`` adds to an earlier drug directory or lists with other values.

    ``change`` is ``added`` or ``changed``; the values of the earlier directory have the
    prefix ``old_``. Text is compared exactly, and NULL equals NULL only.
    """
    values = DIRECTORY_COLUMNS[1:]
    old = earlier.select("ndc", F.lit(True).alias("_known"), *[F.col(c).alias(f"old_{c}") for c in values])
    same = F.struct(*values).eqNullSafe(F.struct(*[F.col(f"old_{c}").alias(c) for c in values]))
    return latest.join(old, "ndc", "left").where(F.col("_known").isNull() | ~same).select(
        "ndc", F.when(F.col("_known").isNull(), "added").otherwise("changed").alias("change"), *values, *[f"old_{c}" for c in values])


def ndc_listing_years(yearly_drugs: DataFrame) -> DataFrame:
    """First and last capture year of every NDC and the number of years it was listed."""
    return (
        yearly_drugs.where(F.col("ndc").isNotNull())
        .groupBy("ndc")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_distinct("year").cast("int").alias("years"),
        )
    )


def drug_history(yearly_drugs: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Periods of years in which an NDC kept its name, proprietary name and schedule.

    A year's data are its last row in source order, taken whole. Years without the
    NDC do not end a period; values that return after a change begin a new one.
    """
    values = ("name", "proprietary_name", "schedule")
    last = F.max_by(F.struct(*values), source_order())
    per_year = (
        normalized(yearly_drugs, values, tokens)
        .where(F.col("ndc").isNotNull())
        .groupBy("ndc", "year")
        .agg(last.alias("_values"))
    )
    by_year = Window.partitionBy("ndc").orderBy("year")
    changed = ~F.lag("_values").over(by_year).eqNullSafe(F.col("_values"))
    return (
        per_year.withColumn("_changed", changed.cast("int"))
        .withColumn("_period", F.sum("_changed").over(by_year))
        .groupBy("ndc", "_period", "_values")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .select("ndc", "first_year", "last_year", "_values.*")
    )


def discontinued_drugs(yearly_drugs: DataFrame, directory: DataFrame) -> DataFrame:
    """NDCs not listed in the latest capture year, with their last known names.

    The latest year is a scalar subquery over the yearly rows, so the plan stays lazy.
    """
    latest = yearly_drugs.select(F.max("year")).scalar()
    years = ndc_listing_years(yearly_drugs).where(F.col("last_year") < latest)
    return years.join(directory, "ndc").select(
        "ndc", "last_year", "name", "proprietary_name", "schedule"
    )


def schedule_changes(yearly_drugs: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Each change of an NDC's schedule between consecutive rows in source order.

    NULL counts as a value (NULL to NULL is no change). The window is
    partitioned by NDC, so no task sees more than one NDC's history.
    """
    rows = normalized(yearly_drugs, ("schedule",), tokens)
    w = Window.partitionBy("ndc").orderBy(source_order().asc())
    prev = F.lag("schedule").over(w)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    return (
        rows.where(F.col("ndc").isNotNull())
        .withColumn("old_schedule", prev)
        .withColumn("_has_prev", has_prev)
        .where(F.col("_has_prev") & ~F.col("old_schedule").eqNullSafe(F.col("schedule")))
        .select("ndc", "year", "old_schedule", F.col("schedule").alias("new_schedule"))
    )


def name_changes(yearly_drugs: DataFrame) -> DataFrame:
    """NDCs listed under two or more names, with each name's first and last year."""
    per_name = (
        yearly_drugs.where(F.col("ndc").isNotNull() & F.col("name").isNotNull())
        .groupBy("ndc", "name")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("ndc"))
    return (
        per_name.withColumn("_names", names)
        .where(F.col("_names") >= 2)
        .select("ndc", "name", "first_year", "last_year")
    )


def labeler_product_counts(directory: DataFrame, ingredients: DataFrame) -> DataFrame:
    """NDCs and ingredient records per labeler (first five characters of a valid NDC).

    Ingredient records are first counted per NDC (map-side partial counts), so
    the join moves one row per NDC; a labeler holding a large share of all
    products only meets partial aggregates.
    """
    valid = directory.where(strict_nine_digit("ndc")).select(
        "ndc", F.substring("ndc", 1, 5).alias("labeler")
    )
    per_ndc = ingredients.where(F.col("ndc").isNotNull()).groupBy("ndc").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        valid.join(per_ndc, "ndc", "left")
        .groupBy("labeler")
        .agg(
            F.count(F.lit(1)).alias("ndcs"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("ingredient_rows"),
        )
    )


def ingredient_sets_per_ndc(ingredients: DataFrame) -> DataFrame:
    """Every NDC's distinct ingredient names as one ascending list, plus its record count."""
    return (
        ingredients.where(F.col("ndc").isNotNull() & F.col("ingredient").isNotNull())
        .groupBy("ndc")
        .agg(
            F.array_sort(F.collect_set("ingredient")).alias("ingredients"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def era_row_counts(yearly_drugs: DataFrame, yearly_ingredients: DataFrame) -> DataFrame:
    """Drug rows, distinct NDCs and ingredient rows produced per year."""
    drugs = yearly_drugs.groupBy("year").agg(
        F.count(F.lit(1)).alias("drug_rows"), F.count_distinct("ndc").alias("distinct_ndcs")
    )
    ings = yearly_ingredients.groupBy("year").agg(F.count(F.lit(1)).alias("ingredient_rows"))
    return (
        drugs.join(ings, "year", "full")
        .select(
            "year",
            F.coalesce("drug_rows", F.lit(0)).cast("long").alias("drug_rows"),
            F.coalesce("distinct_ndcs", F.lit(0)).cast("long").alias("distinct_ndcs"),
            F.coalesce("ingredient_rows", F.lit(0)).cast("long").alias("ingredient_rows"),
        )
    )
