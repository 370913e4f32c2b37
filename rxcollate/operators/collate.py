"""Collate the three publication formats into yearly drug and ingredient rows.

Each era's files are parsed, de-duplicated within a year (keeping the first
occurrence's position) and joined as the format requires:

* old (2000-2005): fixed-width listings and formulations; formulations reach
  their NDCs through the ``lookup`` key of the same year's listings;
* mid (2006-2010): as old, plus schedule files left-joined on ``lookup``;
* new (2011-2018): tab-separated product files whose semicolon-separated
  ingredient, amount and unit lists are exploded in parallel.

Yearly drug rows carry their first-occurrence position (year, manifest_pos,
line_no, then the schedule line for rows multiplied by several schedules),
which later decides the last known row of each NDC. ``year`` is part of every
key, so parallelism is not capped by the number of years.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcollate.functions.codes import ndc_from_hyphenated, ndc_from_segments, segment_to_int
from rxcollate.functions.text import null_tokens, strip_ws
from rxcollate.functions.units import schedule_digit, unit_numerator
from rxcollate.operators.skew_join import join_split
from rxcollate.rules import ERA_BOUNDS, FIXED_WIDTH_LAYOUTS, NULL_TOKENS, SCHEDULE_CODES
from rxcollate.session import stored
from rxcollate.sources.lines import (
    PRODUCT_FIELDS,
    fixed_width_lines,
    parse_line_dictionary,
    parse_listings,
    parse_products,
)

DRUG_COLUMNS = ("year", "ndc", "name", "proprietary_name", "schedule")
POSITION_COLUMNS = ("manifest_pos", "line_no", "sched_manifest_pos", "sched_line_no")
INGREDIENT_COLUMNS = ("year", "ndc", "ingredient", "amount", "unit")

OLD_LISTINGS = ("old_listings",)
MID_LISTINGS = ("mid_listings", "mid_listings_wide")


@dataclass
class Collated:
    """Yearly output of a collate job.

    ``drugs``: year, ndc, name, proprietary_name, schedule and the position
    columns. ``ingredient_rows``: (year, ndc, ingredient, amount, unit), where rows may
    repeat, for results that merge them anyway; ``ingredients`` has each row once. Both are
    made by ``collate_ingredients`` when first asked for: drugs alone need no formulations.
    """

    drugs: DataFrame
    collate_ingredients: Callable[[], DataFrame]

    @cached_property
    def ingredient_rows(self) -> DataFrame:
        return self.collate_ingredients()

    @property
    def ingredients(self) -> DataFrame:
        return self.ingredient_rows.distinct()

    def union(self, other: "Collated") -> "Collated":
        return Collated(
            self.drugs.unionByName(other.drugs),
            lambda: self.ingredient_rows.unionByName(other.ingredient_rows),
        )


# Position keys: (manifest_pos, line_no) packed into one exact decimal,
# manifest_pos * 10^19 + line_no, which orders like the pair for any two
# non-negative bigints and lets ``min`` run as a hash aggregation.
_POS_SCALE_TEXT = "10000000000000000000"


def _pos_scale() -> Column:
    return F.lit(_POS_SCALE_TEXT).cast("decimal(38,0)")


def position_key(manifest_pos: str = "manifest_pos", line_no: str = "line_no") -> Column:
    """One sortable value for a (manifest position, line number) pair."""
    return F.col(manifest_pos).cast("decimal(38,0)") * _pos_scale() + F.col(line_no).cast(
        "decimal(38,0)"
    )


def first_position() -> Column:
    """Earliest (manifest_pos, line_no) of a group of equal rows, as a position key."""
    return F.min(position_key()).alias("_first")


def key_manifest_pos(key: str = "_first") -> Column:
    return F.floor(F.col(key) / _pos_scale()).cast("long")


def key_line_no(key: str = "_first") -> Column:
    return (F.col(key) % _pos_scale()).cast("long")


def listing_fields(layouts: Iterable[str]) -> list[str]:
    names: list[str] = []
    for layout in layouts:
        for name, _ in FIXED_WIDTH_LAYOUTS[layout]:
            if name not in names:
                names.append(name)
    return names


def listing_rows(
    catalog: DataFrame, lines: DataFrame, layouts=OLD_LISTINGS, tokens=NULL_TOKENS
) -> DataFrame:
    """Parsed listings lines with integer code segments (NULL when not a number)."""
    return with_code_segments(parse_listings(catalog, lines, list(layouts), tokens))


def with_code_segments(rows: DataFrame) -> DataFrame:
    """Add ``lbl`` and ``prod``: the code segments as integers (NULL when not numbers)."""
    return rows.withColumn("lbl", segment_to_int("lblcode")).withColumn(
        "prod", segment_to_int("prodcode")
    )


def part_of(layout: Column) -> Column:
    """The table a layout's rows belong to (both mid-era listings layouts are one)."""
    return F.when(layout == "mid_listings_wide", F.lit("mid_listings")).otherwise(layout)


def line_dictionary(catalog: DataFrame, lines: DataFrame, layouts) -> DataFrame:
    """Every different line of a year and fixed-width layout once (``text``), with the
    position of its first occurrence.

    Snapshots repeat most lines of the snapshot before. Repeats are merged where they are
    read, before the shuffle, and each different line is parsed only once.
    """
    rows = fixed_width_lines(catalog, lines, layouts)
    return rows.groupBy("year", "layout", "text").agg(first_position())


def shared_rows(catalog: DataFrame, lines: DataFrame, layouts, tokens=NULL_TOKENS) -> DataFrame:
    """Distinct parsed rows of the fixed-width ``layouts`` within each year, with
    the position of each row's first occurrence.

    One keep-first aggregation covers every layout: rows group by year, ``part``
    (listings, formulations, schedules or classes of an era) and all parsed fields,
    with listing code segments compared as integers (``0932`` equals ``932``).
    ``lk`` is the key of joins on lookup, a struct under which NULL matches NULL.
    """
    layouts = list(layouts)
    parsed = parse_line_dictionary(line_dictionary(catalog, lines, layouts), layouts, tokens)
    rows = with_code_segments_if_listed(parsed, layouts)
    fields = [f for f in listing_fields(layouts) if f not in ("lblcode", "prodcode")]
    codes = ["lbl", "prod"] if "lbl" in rows.columns else []
    return (
        rows.withColumn("part", part_of(F.col("layout")))
        .groupBy("year", "part", *codes, *fields)
        .agg(F.min("_first").alias("_first"))
        .withColumns({"lk": F.struct("lookup"), "manifest_pos": key_manifest_pos(), "line_no": key_line_no()})
        .drop("_first")
    )


def with_code_segments_if_listed(rows: DataFrame, layouts) -> DataFrame:
    if any(l in OLD_LISTINGS + MID_LISTINGS for l in layouts):
        return with_code_segments(rows)
    return rows


def kept_listings_of(groups: DataFrame, layouts=OLD_LISTINGS) -> DataFrame:
    """Listings with numeric codes, once per year over all parsed fields.

    ``groups`` come from :func:`shared_rows`. Each kept listing has its
    ``ndc``, its ``lk`` join key and the position of its first occurrence.
    """
    part = "old_listings" if tuple(layouts) == OLD_LISTINGS else "mid_listings"
    fields = [f for f in listing_fields(layouts) if f not in ("lblcode", "prodcode")]
    return groups.where(
        (F.col("part") == part) & F.col("lbl").isNotNull() & F.col("prod").isNotNull()
    ).select(
        "year", "lk", ndc_from_segments("lbl", "prod").alias("ndc"), *fields, "manifest_pos",
        "line_no",
    )


def bad_code_rejects(
    catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS
) -> DataFrame:
    """Listings lines (old and mid eras) dropped because a code segment is not a number."""
    rows = listing_rows(catalog, lines, OLD_LISTINGS + MID_LISTINGS, tokens)
    return (
        rows.where(F.col("lbl").isNull() | F.col("prod").isNull())
        .select("file_id", "line_no", "lblcode", "prodcode")
        .dropDuplicates(["file_id", "line_no"])
    )


def _drug_rows(df: DataFrame, name: Column, proprietary: Column, schedule: Column,
               sched_pos: Column | None = None, sched_line: Column | None = None) -> DataFrame:
    null_long = F.lit(None).cast("long")
    return df.select(
        "year",
        "ndc",
        name.alias("name"),
        proprietary.cast("string").alias("proprietary_name"),
        schedule.cast("string").alias("schedule"),
        "manifest_pos",
        "line_no",
        (sched_pos if sched_pos is not None else null_long).alias("sched_manifest_pos"),
        (sched_line if sched_line is not None else null_long).alias("sched_line_no"),
    )


OLD_LAYOUTS = ("old_listings", "old_formulat")
MID_LAYOUTS = ("mid_listings", "mid_listings_wide", "mid_formulat", "mid_schedule")
FORMULATION_LAYOUTS = ("old_formulat", "mid_formulat")


def listed_rows(catalog: DataFrame, lines: DataFrame, layouts, tokens=NULL_TOKENS) -> DataFrame:
    """:func:`shared_rows` of those ``layouts`` that drug rows are made of: all but the formulations."""
    return shared_rows(catalog, lines, [name for name in layouts if name not in FORMULATION_LAYOUTS], tokens)


def formulation_rows(catalog: DataFrame, lines: DataFrame, layouts, tokens=NULL_TOKENS) -> DataFrame:
    """(year, lk, ingredient, amount, unit) of the formulations among ``layouts``.

    Equal lines of a year are parsed once. Rows may still repeat; their positions don't matter.
    """
    layouts = [name for name in layouts if name in FORMULATION_LAYOUTS]
    texts = fixed_width_lines(catalog, lines, layouts).select("year", "layout", "text").distinct()
    return parse_line_dictionary(texts, layouts, tokens).select(
        "year", F.struct("lookup").alias("lk"), F.upper("active_ingred").alias("ingredient"),
        F.col("ai_strength").alias("amount"), F.col("ai_unit").alias("unit"),
    )


def collate_fixed_width(groups: DataFrame, formulations: Callable[[], DataFrame]) -> Collated:
    """Yearly drug and ingredient rows of the fixed-width eras.

    ``groups`` come from :func:`listed_rows`, best stored when both results are used, since
    several joins read them; ``formulations`` gives the rows of :func:`formulation_rows`.
    Listings, formulations and schedules meet on (year, lookup), where NULL lookups match
    each other. A lookup shared by very many rows, such as NULL, is split over tasks.
    Listings take one row per schedule row, ordered after the listing by the schedule
    row's position, or one row with a NULL schedule when there is none (every old-era
    year, and mid-era years without schedule files). Formulations take one row per listed
    NDC of the same year and lookup; a lookup reused within a year cross-matches, as published.
    """
    listings = groups.where(
        F.col("part").isin("old_listings", "mid_listings")
        & F.col("lbl").isNotNull()
        & F.col("prod").isNotNull()
    ).select("year", "lk", ndc_from_segments("lbl", "prod").alias("ndc"), "tradename", "manifest_pos", "line_no")
    name = F.upper("tradename")
    if "schedule" in groups.columns:
        schedules = groups.where(F.col("part") == "mid_schedule").select(
            "year", "lk", "schedule", F.col("manifest_pos").alias("sched_manifest_pos"),
            F.col("line_no").alias("sched_line_no"),
        )
        drugs = _drug_rows(
            join_split(listings, schedules, ["year", "lk"], "left"), name, F.lit(None), F.col("schedule"),
            F.col("sched_manifest_pos"), F.col("sched_line_no"),
        )
    else:
        drugs = _drug_rows(listings, name, F.lit(None), F.lit(None))
    listed = listings.select("year", "lk", "ndc")
    return Collated(
        drugs, lambda: join_split(formulations(), listed, ["year", "lk"], distinct=True).select(*INGREDIENT_COLUMNS))


def collate_old_era(catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS) -> Collated:
    """Yearly drug and ingredient rows of the 2000-2005 fixed-width files."""
    return collate_fixed_width(
        listed_rows(catalog, lines, OLD_LAYOUTS, tokens),
        lambda: formulation_rows(catalog, lines, OLD_LAYOUTS, tokens))


def collate_mid_era(catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS) -> Collated:
    """Yearly drug rows with schedules and ingredient rows of the 2006-2010 files."""
    return collate_fixed_width(
        listed_rows(catalog, lines, MID_LAYOUTS, tokens),
        lambda: formulation_rows(catalog, lines, MID_LAYOUTS, tokens))


# ------------------------------------------------------------------ new era


def _item_count(c: str) -> Column:
    """Items of a ``;``-separated list, counted without splitting it."""
    return F.length(c) - F.length(F.replace(c, F.lit(";"), F.lit(""))) + 1


def product_rows(
    catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS, schedule_codes=SCHEDULE_CODES
) -> DataFrame:
    """Parsed product rows with formatted NDC, upper-cased names and schedule digits.

    Adds ``_reject``: ``null_ndc`` or ``unequal_lists`` for rows that go to the
    quarantine, NULL otherwise.
    """
    raw = parse_products(catalog, lines, tokens)
    lists_present = (
        F.col("ingredient").isNotNull() & F.col("amount").isNotNull() & F.col("unit").isNotNull()
    )
    unequal = lists_present & (
        (_item_count("ingredient") != _item_count("amount"))
        | (_item_count("amount") != _item_count("unit"))
    )
    return raw.select(
        "file_id",
        "line_no",
        "year",
        "manifest_pos",
        ndc_from_hyphenated("ndc").alias("ndc"),
        F.upper("proprietary_name").alias("proprietary_name"),
        F.upper("name").alias("name"),
        "ingredient",
        "amount",
        "unit",
        schedule_digit("schedule", schedule_codes).alias("schedule"),
        F.when(F.col("ndc").isNull(), "null_ndc").when(unequal, "unequal_lists").alias("_reject"),
        F.when(lists_present, _item_count("ingredient")).alias("_n_ingredients"),
        F.when(lists_present, _item_count("amount")).alias("_n_amounts"),
        F.when(lists_present, _item_count("unit")).alias("_n_units"),
    )


def parallel_list_rejects(
    catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS
) -> DataFrame:
    """Quarantine: product lines with a missing NDC or unequal ingredient lists."""
    rows = product_rows(catalog, lines, tokens)
    return (
        rows.where(F.col("_reject").isNotNull())
        .select(
            "file_id",
            "line_no",
            F.col("_reject").alias("reason"),
            F.when(F.col("_reject") == "unequal_lists", F.col("_n_ingredients"))
            .alias("ingredients"),
            F.when(F.col("_reject") == "unequal_lists", F.col("_n_amounts")).alias("amounts"),
            F.when(F.col("_reject") == "unequal_lists", F.col("_n_units")).alias("units"),
        )
        .dropDuplicates(["file_id", "line_no"])
    )


def quarantine_summary(catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Per year and reason: product lines rejected, and all product lines of the year.

    Years with product lines have a row for each reason, also where nothing was rejected.
    """
    rows = product_rows(catalog, lines, tokens).select("file_id", "line_no", "year", "_reject")
    reasons = ("null_ndc", "unequal_lists")
    counts = rows.dropDuplicates(["file_id", "line_no"]).groupBy("year").agg(
        F.count(F.lit(1)).alias("product_lines"),
        *[F.count_if(F.col("_reject") == r).alias(r) for r in reasons],
    )
    per_reason = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rejected")) for r in reasons])
    return counts.select("year", "product_lines", F.inline(per_reason)).select("year", "reason", "rejected", "product_lines")


def explode_ingredient_lists(products: DataFrame) -> DataFrame:
    """Pair the ``;``-separated ingredient, amount and unit lists by position.

    Items are stripped of white space; ingredient is upper-cased, unit becomes
    the upper-cased text before its first ``/``. Rows must have equal list
    lengths (see :func:`product_rows`).
    """
    items = F.arrays_zip(*[F.split(column, ";", -1).alias(column) for column in ("ingredient", "amount", "unit")])
    listed = products.where(
        F.col("ingredient").isNotNull() & F.col("amount").isNotNull() & F.col("unit").isNotNull()
    ).select("year", "ndc", F.inline(items).alias("ingredient", "amount", "unit"))
    return listed.select(
        "year", "ndc", F.upper(strip_ws("ingredient")).alias("ingredient"), strip_ws("amount").alias("amount"),
        unit_numerator(strip_ws("unit")).alias("unit"),
    )


def collate_new_era(
    catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS, schedule_codes=SCHEDULE_CODES
) -> Collated:
    """Yearly drug and exploded ingredient rows of the 2011-2018 product files.

    Rows equal in all seven parsed fields count once per year; quarantined rows
    (missing NDC, unequal lists) yield neither drug nor ingredient rows. A
    product without ingredient data still yields its drug row.
    """
    return collate_products(product_rows(catalog, lines, tokens, schedule_codes))


def collate_products(rows: DataFrame) -> Collated:
    """Yearly drug and ingredient rows of parsed product rows (see :func:`product_rows`)."""
    return collate_distinct_products(distinct_products(rows))


def distinct_products(rows: DataFrame) -> DataFrame:
    """The product rows that are not rejected, once per year, with their first position."""
    return (
        rows.where(F.col("_reject").isNull())
        .groupBy("year", *PRODUCT_FIELDS)
        .agg(first_position())
        .select(
            "year",
            *PRODUCT_FIELDS,
            key_manifest_pos().alias("manifest_pos"),
            key_line_no().alias("line_no"),
        )
    )


def collate_distinct_products(deduped: DataFrame) -> Collated:
    """Yearly drug and ingredient rows of :func:`distinct_products`."""
    drugs = _drug_rows(deduped, F.col("name"), F.col("proprietary_name"), F.col("schedule"))
    return Collated(drugs, lambda: explode_ingredient_lists(deduped))


def collate_years(catalog: DataFrame, lines: DataFrame, years: Iterable[int], tokens=NULL_TOKENS) -> Collated:
    """Yearly rows of a catalog that holds files of ``years`` only; the lines are not read for
    formats that these years do not use."""
    first_new = next(first for era, first, _ in ERA_BOUNDS if era == "new")
    years = [year for year in years if year is not None] or [first_new]
    if min(years) >= first_new:
        return collate_distinct_products(stored(distinct_products(product_rows(catalog, lines, tokens)), "products"))
    if max(years) < first_new:
        return collate_stored_fixed_width(catalog, lines, tokens)
    return collate_all(catalog, lines, tokens)


def collate_stored_fixed_width(catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS) -> Collated:
    """Yearly rows of both fixed-width eras. Listings and schedules are stored, since drugs and
    ingredients need them; formulations are read only when ingredients are asked for."""
    layouts = OLD_LAYOUTS + MID_LAYOUTS
    groups = stored(listed_rows(catalog, lines, layouts, tokens), "fixed-width")
    return collate_fixed_width(groups, lambda: stored(formulation_rows(catalog, lines, layouts, tokens), "formulations"))


def collate_all(catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS) -> Collated:
    """Yearly rows of all three eras.

    What drugs and ingredients share is stored in the checkpoint folder, so that its lines are
    parsed once.
    """
    fixed_width = collate_stored_fixed_width(catalog, lines, tokens)
    products = stored(distinct_products(product_rows(catalog, lines, tokens)), "products")
    return fixed_width.union(collate_distinct_products(products))


def listed_ndcs(catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """(year, lk, ndc) of the listings with numeric codes, each once per line beginning.

    Lookup and codes begin every listings line, so lines are cut behind them. That leaves few
    different ones to parse.
    """
    layouts, fields = OLD_LISTINGS + MID_LISTINGS, ("lookup", "lblcode", "prodcode")
    ends = []
    for layout in layouts:
        names = [name for name, _ in FIXED_WIDTH_LAYOUTS[layout]]
        last = max(names.index(name) for name in fields)
        ends.append(sum(width for _, width in FIXED_WIDTH_LAYOUTS[layout][: last + 1]))
    begins = fixed_width_lines(catalog, lines, layouts).select("year", "layout", F.substring("text", 1, max(ends)).alias("text"))
    rows = with_code_segments(parse_line_dictionary(begins.distinct(), layouts, tokens, fields))
    return rows.where(F.col("lbl").isNotNull() & F.col("prod").isNotNull()).select(
        "year", F.struct("lookup").alias("lk"), ndc_from_segments("lbl", "prod").alias("ndc")
    )


def ingredient_rows_alone(catalog: DataFrame, lines: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """The ``ingredient_rows`` of :func:`collate_all`, for results that need no drug rows.

    Names, schedules and positions are not collated for them.
    """
    listed = stored(listed_ndcs(catalog, lines, tokens), "listed")
    formulations = stored(formulation_rows(catalog, lines, OLD_LAYOUTS + MID_LAYOUTS, tokens), "formulations")
    fixed_width = join_split(formulations, listed, ["year", "lk"], distinct=True).select(*INGREDIENT_COLUMNS)
    products = product_rows(catalog, lines, tokens).where(F.col("_reject").isNull())
    return fixed_width.unionByName(explode_ingredient_lists(products))


def rejected_products(rows: DataFrame) -> DataFrame:
    """(year, file_id, line_no, reason) of parsed product rows that go to the quarantine."""
    rejected = rows.where(F.col("_reject").isNotNull())
    return rejected.select("year", "file_id", "line_no", F.col("_reject").alias("reason")).dropDuplicates(["file_id", "line_no"])


def normalized(df: DataFrame, columns: Iterable[str], tokens=NULL_TOKENS) -> DataFrame:
    """Apply the missing-value tokens again to the given output columns."""
    tokens = tuple(tokens)
    return df.withColumns({c: null_tokens(c, tokens) for c in columns})
