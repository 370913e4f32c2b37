"""Connected components of an edge table.

Alternates two star operations until only stars are left: every node hangs its
larger neighbours (first half) and then its smaller ones (second half) onto
the smallest node it knows. The number of passes grows with the logarithm of
a component's size, not with its diameter. Every pass is groupBy-min plus one
join, so a node with very many neighbours costs combined partial minima and a
join that adaptive execution can split; no neighbour list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcollate.session import compact, stored


def _hang_on_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star operation over (u, v) with u > v; the result has the same form. Edges
    repeat after the first half; the second half makes them distinct again."""
    seen = edges
    if both_ways:
        seen = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = seen.groupBy("u").agg(F.min("v").alias("m"))
    if both_ways:
        smallest = smallest.select("u", F.least("u", "m").alias("m"))
        return seen.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    moved = seen.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or has exactly one edge, to a centre."""
    ends = edges.select("u", F.lit(1).alias("own")).unionByName(edges.select(F.col("v").alias("u"), F.lit(0).alias("own")))
    seen = ends.groupBy("u").agg(F.sum("own").alias("own"), F.min("own").alias("least"))
    return seen.where("own > 1 OR (own = 1 AND least = 0)").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``component`` is the smallest node reachable, itself included. Edges may
    repeat, run either way or join a node with itself; edges with a NULL end
    are ignored. Nodes without an edge are not in the result.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))
    )
    edges = stored(compact(edges.distinct()), "edges")
    while not _only_stars(edges):
        edges = stored(compact(_hang_on_smallest(_hang_on_smallest(edges, True), False)), "edges")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
