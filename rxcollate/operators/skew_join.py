"""An equi-join that spreads the rows of very frequent keys over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_ROWS = 10_000  # rows of one side of a frequent key that meet the other side in one group
MOST_SPLIT = 1_000  # keys split per side; any other key holds less than 1/1000 of the side's rows


def join_split(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", part_rows: int = PART_ROWS, *,
    distinct: bool = False,
) -> DataFrame:
    """``left.join(right, keys, how)`` for ``how`` = ``inner`` or ``left``, with frequent keys split.

    A key with more than ``part_rows`` rows on a side has them divided into parts by a hash of
    the row, and the other side's rows of the key are repeated for each part. Every pair of rows
    still meets exactly once, and the repeated rows are a small share of the key's result. At most
    ``MOST_SPLIT`` keys per side are split, so their list is small enough to broadcast; the others
    are joined whole. NULL keys match nothing; wrap a key in a struct to let NULL match NULL. The
    sides share no column names but the keys. With ``distinct``, equal rows of a side count once;
    they are merged where the shuffle for the join has brought them together.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    parts = frequent_keys(left, keys, part_rows, "_left_parts")
    if how == "left":  # a left row must be in one place only, to be kept once when nothing matches
        parts = parts.withColumn("_right_parts", F.lit(1).cast("long"))
    else:
        parts = parts.join(frequent_keys(right, keys, part_rows, "_right_parts"), keys, "full")
    left_rows = _spread(left, parts, keys, own="_left", other="_right")
    right_rows = _spread(right, parts, keys, own="_right", other="_left")
    places = [*keys, "_left", "_right"]
    if distinct:  # equal rows have equal hashes, so they are in the same part
        left_rows, right_rows = (rows.repartition(*places).distinct() for rows in (left_rows, right_rows))
    return left_rows.join(right_rows, places, how).drop("_left", "_right")


def frequent_keys(rows: DataFrame, keys: list[str], part_rows: int, name: str) -> DataFrame:
    """The most frequent keys with more than ``part_rows`` rows, and how many parts they need."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > part_rows)
    most = counts.orderBy(F.desc("_n"), *keys).limit(MOST_SPLIT)
    return most.select(*keys, F.ceil(F.col("_n") / part_rows).cast("long").alias(name))


def _spread(rows: DataFrame, parts: DataFrame, keys: list[str], own: str, other: str) -> DataFrame:
    """Give each row its part of its own side, and a copy for every part of the other side."""
    def number(side: str) -> Column:
        return F.coalesce(F.col(f"{side}_parts"), F.lit(1).cast("long"))

    part = F.pmod(F.xxhash64(*rows.columns), number(own))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), number(other) - 1))
    return rows.join(F.broadcast(parts), keys, "left").select(*rows.columns, part.alias(own), copies.alias(other))
