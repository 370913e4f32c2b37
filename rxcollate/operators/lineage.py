"""Group NDCs that are one product under changed codes.

Two NDCs are linked when both appear with the same non-null ``lookup`` in the
kept listings of the same year. Every NDC of a group is linked with the
group's smallest NDC, so a lookup shared by many NDCs costs one edge for each and
not one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcollate.operators.components import connected_components
from rxcollate.operators.collate import MID_LISTINGS, OLD_LISTINGS, kept_listings_of, shared_rows


def listing_memberships(catalog: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(NDC nodes, distinct (year, lookup, ndc) memberships) of the old and mid eras."""
    rows = shared_rows(catalog, lines, OLD_LISTINGS + MID_LISTINGS)
    kept = kept_listings_of(rows, OLD_LISTINGS).select("year", "lookup", "ndc").unionByName(
        kept_listings_of(rows, MID_LISTINGS).select("year", "lookup", "ndc")
    )
    nodes = kept.select("ndc").distinct()
    members = kept.where(F.col("lookup").isNotNull()).distinct()
    return nodes, members


def linked_components(nodes: DataFrame, members: DataFrame, group_cols=("year", "lookup")) -> DataFrame:
    """Label every node with the smallest node of its component (``component``)."""
    group_cols = list(group_cols)
    smallest = members.groupBy(*group_cols).agg(F.min("ndc").alias("smallest"))
    found = connected_components(members.join(smallest, group_cols), "ndc", "smallest")
    return nodes.select("ndc").join(found.withColumnRenamed("node", "ndc"), "ndc", "left").select(
        "ndc", F.coalesce("component", "ndc").alias("component")
    )


def ndc_lineage_components(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per NDC of the fixed-width eras: its component and the component size."""
    nodes, members = listing_memberships(catalog, lines)
    comp = linked_components(nodes, members)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("ndc", "component", "size")
