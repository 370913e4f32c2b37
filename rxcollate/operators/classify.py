"""Classify NDCs from their ingredient records.

* Opioid / recovery codes: each ingredient record is coded by the first word
  of its name against dose thresholds in mg and a recovery-ingredient list;
  an NDC takes the maximum of its records' codes.
* Child-psychiatric categories: ingredient records matching a category entry
  by full name get one indicator column per category.

Rule tables are parameters compiled into literal maps (no join for the
thresholds and units); the category list is a small table whose join the planner
chooses by size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcollate.functions.codes import nine_digit
from rxcollate.functions.text import as_double, first_word, strip_ws
from rxcollate.functions.units import amount_to_mg, lookup
from rxcollate.rules import (
    MG_FACTORS,
    OPIOID_THRESHOLDS_MG,
    PSYCHIATRIC_CATEGORIES,
    RECOVERY_INGREDIENTS,
)


def ingredient_doses_mg(ingredients: DataFrame, factors: Mapping[str, float] = MG_FACTORS) -> DataFrame:
    """Every ingredient record with non-null NDC and ingredient, its dose in mg.

    ``amount_value`` is the amount read as a double; ``unit`` is stripped of
    white space; ``mg`` is NULL for units that are not weights (case matters).
    """
    return ingredients.where(F.col("ndc").isNotNull() & F.col("ingredient").isNotNull()).select(
        "ndc",
        "ingredient",
        "amount",
        strip_ws("unit").alias("unit"),
        as_double("amount").alias("amount_value"),
    ).withColumn("mg", amount_to_mg("amount_value", "unit", factors)).select(
        "ndc", "ingredient", "amount", "unit", "amount_value", "mg"
    )


def opioid_kept_rows(ingredients: DataFrame) -> DataFrame:
    """Records the opioid classifier uses: nine-digit NDC, non-empty ingredient, an amount."""
    return ingredients.where(
        nine_digit("ndc")
        & F.col("ingredient").isNotNull()
        & (F.col("ingredient") != "")
        & F.col("amount").isNotNull()
    )


def ingredient_opioid_codes(
    ingredients: DataFrame,
    thresholds: Mapping[str, float] = OPIOID_THRESHOLDS_MG,
    recovery: Sequence[str] = RECOVERY_INGREDIENTS,
    factors: Mapping[str, float] = MG_FACTORS,
) -> DataFrame:
    """Row-level codes of the kept ingredient records.

    opioid: 0 when the first word has no threshold, 1 when mg reaches it,
    otherwise -1 (NULL mg included). recovery: 1 when the first word is a
    recovery ingredient.
    """
    kept = opioid_kept_rows(ingredients)
    fw = first_word("ingredient")
    th = lookup(thresholds, "firstword")
    return (
        kept.select(
            "ndc",
            "ingredient",
            "amount",
            strip_ws("unit").alias("unit"),
            as_double("amount").alias("amount_value"),
            fw.alias("firstword"),
        )
        .withColumn("mg", amount_to_mg("amount_value", "unit", factors))
        .withColumn(
            "opioid",
            F.when(th.isNull(), 0).when(F.col("mg") >= th, 1).otherwise(-1).cast("int"),
        )
        .withColumn("recovery", F.col("firstword").isin(*list(recovery)).cast("int"))
        .select("ndc", "ingredient", "amount", "unit", "amount_value", "mg", "firstword",
                "opioid", "recovery")
    )


def opioid_classification(row_codes: DataFrame) -> DataFrame:
    """One row per NDC with records left: the maximum of each row code."""
    return row_codes.groupBy("ndc").agg(
        F.max("opioid").cast("int").alias("opioid"), F.max("recovery").cast("int").alias("recovery")
    )


def dual_class_drugs(codes: DataFrame) -> DataFrame:
    """NDCs coded both prescription opioid and recovery drug."""
    return codes.where((F.col("opioid") == 1) & (F.col("recovery") == 1))


def low_dose_opioid_drugs(row_codes: DataFrame, codes: DataFrame) -> DataFrame:
    """NDCs with any below-threshold opioid record, with the code the maximum gives them."""
    low = row_codes.where(F.col("opioid") == -1).select("ndc").distinct()
    return low.join(codes, "ndc").select("ndc", F.col("opioid").alias("code"))


def recovery_drug_names(row_codes: DataFrame, directory: DataFrame) -> DataFrame:
    """Recovery (ndc, ingredient) pairs with the drug's last known names."""
    rec = row_codes.where(F.col("recovery") == 1).select("ndc", "ingredient").distinct()
    return rec.join(directory, "ndc", "left").select("ndc", "ingredient", "name", "proprietary_name")


def with_drug_names(codes: DataFrame, directory: DataFrame) -> DataFrame:
    """Opioid codes joined to the drug directory's last known names and schedule."""
    return codes.join(directory, "ndc").select(
        "ndc", "opioid", "recovery", "name", "proprietary_name", "schedule"
    )


# --------------------------------------------------------------- psychiatric


def psychiatric_kept_rows(ingredients: DataFrame) -> DataFrame:
    """Records the psychiatric classifier uses: nine-digit NDC and non-empty ingredient."""
    return ingredients.where(
        nine_digit("ndc") & F.col("ingredient").isNotNull() & (F.col("ingredient") != "")
    )


def category_matches(categories: DataFrame, ingredients: DataFrame) -> DataFrame:
    """One row per (category entry, matching ingredient record), plus unmatched entries.

    Matching is on the exact full ingredient name. Entries matching nothing are found
    with an anti join on the matched names and get a NULL ``ndc``.
    """
    cats = categories.select("category", "ingredient")
    kept = psychiatric_kept_rows(ingredients).select("ndc", "ingredient")
    matched = kept.join(cats, "ingredient").select("category", "ingredient", "ndc")
    names = matched.select("ingredient").distinct()
    unmatched = categories.select("category", "ingredient").join(names, "ingredient", "left_anti")
    return matched.unionByName(
        unmatched.select("category", "ingredient", F.lit(None).cast("string").alias("ndc"))
    )


def unmatched_category_entries(categories: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Category entries whose ingredient matches no kept ingredient record."""
    names = (
        psychiatric_kept_rows(ingredients)
        .select("ingredient")
        .join(categories.select("ingredient").distinct(),
              "ingredient", "left_semi")
        .distinct()
    )
    return (
        categories.select("category", "ingredient")
        .join(names, "ingredient", "left_anti")
        .select("category", "ingredient")
    )


def category_indicators(
    matches: DataFrame, categories: Iterable[str] = PSYCHIATRIC_CATEGORIES
) -> DataFrame:
    """One 0/1 column per category (in the given order) for every match row."""
    return matches.select(
        "ndc", *[(F.col("category") == c).cast("int").alias(c) for c in categories]
    )


def psychiatric_flags_per_ndc(
    indicators: DataFrame, categories: Iterable[str] = PSYCHIATRIC_CATEGORIES
) -> DataFrame:
    """One row per NDC with the maximum of each category indicator."""
    cats = list(categories)
    return (
        indicators.where(F.col("ndc").isNotNull())
        .groupBy("ndc")
        .agg(*[F.max(c).cast("int").alias(c) for c in cats])
    )


def category_drug_matches(matches: DataFrame, directory: DataFrame) -> DataFrame:
    """Match rows with a NDC joined to the drug directory's names; repeats stay."""
    return (
        matches.where(F.col("ndc").isNotNull())
        .join(directory, "ndc")
        .select("category", "ingredient", "ndc", "name", "proprietary_name")
    )


# ------------------------------------------------------------- other classes


def threshold_classes(rules: DataFrame, row_codes: DataFrame) -> DataFrame:
    """(ndc, class, code) for any classes that a table (class, ingredient, min_mg) defines.

    ``row_codes`` come from :func:`ingredient_opioid_codes`. In each class, a record is
    coded 1 when its first word has a rule and its dose reaches the minimum, -1 when it
    doesn't, and 0 without a rule. An NDC takes the maximum of its records; codes of 0 are
    left out. Of several rules for a word in a class, the lowest minimum counts.
    """
    rules = rules.groupBy("class", F.col("ingredient").alias("firstword")).agg(F.min("min_mg").alias("min_mg"))
    code = F.when(F.col("mg") >= F.col("min_mg"), 1).otherwise(-1)
    matched = row_codes.join(rules, "firstword").groupBy("ndc", "class").agg(F.max(code).alias("code"), F.count(F.lit(1)).alias("_matched"))
    # Below every minimum counts only if no other record of the NDC is without a rule.
    records = row_codes.groupBy("ndc").agg(F.count(F.lit(1)).alias("_records"))
    return matched.join(records, "ndc").where("code = 1 OR _matched = _records").select("ndc", "class", F.col("code").cast("int").alias("code"))


def inferred_drug_classes(classes: DataFrame, ingredient_sets: DataFrame, directory: DataFrame) -> DataFrame:
    """The usual class of drugs with the same ingredients, for NDCs without a class of their own.

    ``classes`` are (ndc, drug_class), ``ingredient_sets`` (ndc, ingredients). ``peers`` is
    the number of classified NDCs with the same ingredients, ``support`` how many of them
    have the class; ties go to the first class in binary order. Without peers the class is
    NULL and both counts are 0.
    """
    known = classes.where("ndc IS NOT NULL AND drug_class IS NOT NULL").select("ndc", "drug_class").distinct()
    placed = known.join(ingredient_sets.select("ndc", "ingredients"), "ndc")
    peers = placed.groupBy("ingredients").agg(F.count_distinct("ndc").alias("peers"))
    support = placed.groupBy("ingredients", "drug_class").agg(F.count(F.lit(1)).alias("support"))
    usual = support.groupBy("ingredients").agg(F.min(F.struct((-F.col("support")).alias("n"), "drug_class")).alias("best")).join(peers, "ingredients")
    unknown = directory.select("ndc").join(known, "ndc", "left_anti").join(ingredient_sets.select("ndc", "ingredients"), "ndc", "left")
    return unknown.join(usual, "ingredients", "left").select(
        "ndc", F.col("best.drug_class").alias("drug_class"), F.coalesce("peers", F.lit(0)).cast("long").alias("peers"),
        F.coalesce(-F.col("best.n"), F.lit(0)).cast("long").alias("support"))
