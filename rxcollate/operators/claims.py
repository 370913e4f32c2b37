"""Match pharmacy claims to the directories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcollate.operators.directory import ndc_listing_years


def match_claims(claims: DataFrame, directory: DataFrame, codes: DataFrame, yearly_drugs: DataFrame) -> DataFrame:
    """Every claim (claim_id, fill_date, ndc) once, with its drug's last known data and codes.

    ``matched`` says whether the directory has the NDC, ``in_latest_year`` whether the
    latest year alone would have it. Drug columns are NULL for unmatched claims.
    All drug data are first brought to one row per NDC, so the claims are shuffled
    once, and adaptive execution can split an NDC that very many claims share.
    """
    latest = yearly_drugs.select(F.max("year")).scalar()
    years = ndc_listing_years(yearly_drugs).select("ndc", (F.col("last_year") == latest).alias("_latest"))
    drugs = directory.join(codes, "ndc", "left").join(years, "ndc", "left").withColumn("_known", F.lit(True))
    return claims.join(drugs, "ndc", "left").select(
        "claim_id", "fill_date", "ndc",
        F.coalesce("_known", F.lit(False)).alias("matched"),
        "name", "proprietary_name", "schedule", "opioid", "recovery",
        F.coalesce("_latest", F.lit(False)).alias("in_latest_year"),
    )


def claims_report(matched: DataFrame) -> DataFrame:
    """Per fill year: claims, claims matched, and claims the latest year alone would match."""
    return matched.groupBy(F.year("fill_date").alias("fill_year")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if("matched").alias("matched"),
        F.count_if("in_latest_year").alias("matched_by_latest_year"),
    )


def claims_as_filled(claims: DataFrame, history: DataFrame, directory: DataFrame) -> DataFrame:
    """Every claim (claim_id, fill_year, ndc) once, with its drug as listed when it was filled.

    A claim takes the last period of ``history`` that began by its fill year, also after
    that period's last year. ``superseded`` says whether the last known data differ. The
    drug columns are NULL for unknown NDCs and for claims before the first listing. A
    drug's few periods travel as one row, so claims are neither multiplied nor sorted.
    """
    values = ("name", "proprietary_name", "schedule")
    periods = history.groupBy("ndc").agg(F.array_sort(F.collect_list(F.struct("first_year", *values))).alias("_periods"))
    drugs = periods.join(directory.select("ndc", F.struct(*values).alias("_last")), "ndc")
    begun = F.filter("_periods", lambda p: p["first_year"] <= F.col("fill_year"))
    known = claims.join(drugs, "ndc", "left").withColumn("_at", F.get(begun, F.size(begun) - 1))
    same = F.struct(*[F.col(f"_at.{c}").alias(c) for c in values]).eqNullSafe(F.col("_last"))
    return known.select(
        "claim_id", "fill_year", "ndc", F.col("_at.first_year").alias("listed_from"), *[F.col(f"_at.{c}").alias(c) for c in values],
        F.when(F.col("_at").isNotNull(), ~same).alias("superseded"))


def opioid_treatment_history(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """For each patient with prescription opioid claims: when they were filled, and what followed.

    ``claims`` have patient_id, fill_date and ndc; those without patient or date are left
    out. Recovery claims count from the day of the first opioid claim on. Claims are first
    added up per patient and day, so a patient with very many claims is no burden.
    """
    coded = claims.where("patient_id IS NOT NULL AND fill_date IS NOT NULL").join(codes, "ndc")
    opioids = coded.where("opioid = 1").groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("opioid_claims"), F.count_distinct("ndc").alias("opioid_drugs"),
        F.min("fill_date").alias("first_opioid"), F.max("fill_date").alias("last_opioid"))
    days = coded.where("recovery = 1").groupBy("patient_id", "fill_date").agg(F.count(F.lit(1)).alias("_claims"))
    later = F.col("fill_date") >= F.col("first_opioid")
    after = days.join(opioids.select("patient_id", "first_opioid"), "patient_id").where(later).groupBy("patient_id").agg(
        F.sum("_claims").alias("recovery_claims"), F.min("fill_date").alias("first_recovery"))
    return opioids.join(after, "patient_id", "left").select(
        "patient_id", "opioid_claims", "opioid_drugs", "first_opioid", "last_opioid",
        F.coalesce("recovery_claims", F.lit(0)).cast("long").alias("recovery_claims"), "first_recovery",
        F.datediff("first_recovery", "first_opioid").alias("days_to_recovery"))
