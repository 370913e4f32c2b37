"""Distributed global row numbering.

``row_number()`` over an unpartitioned window sends every row to one task.
Here rows are range-partitioned on the ordering columns instead, sorted within
each partition, materialized once (so partition ids are stable on re-read),
and numbered as partition offset + position within the partition. Only the
per-partition counts, one row per partition, are combined globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcollate.session import cut_lineage


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    name: str = "pos",
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_cols`` order.

    With ``distinct_on``, rows equal on those columns (which must include the
    ordering columns) are counted once; the range partitioning already
    clusters them, so this adds no shuffle.
    """
    ranged = df.repartitionByRange(*order_cols)
    if distinct_on:
        ranged = ranged.select(*distinct_on).distinct()
    ranged = cut_lineage(ranged.sortWithinPartitions(*order_cols))
    part = F.spark_partition_id()
    numbered = ranged.withColumn("_part", part).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven-small side.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("long"))
        .drop("_part", "_idx", "_offset")
    )
