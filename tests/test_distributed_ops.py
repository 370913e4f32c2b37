"""Distributed operators against brute-force versions, and partitioning invariance."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rxcollate import jobs
from rxcollate.operators.components import connected_components
from rxcollate.operators.lineage import linked_components
from rxcollate.operators.ranking import global_row_number


def test_global_row_number_matches_sorted_order(spark):
    random.seed(7)
    keys = [f"k{random.randint(0, 10**6):07d}" for _ in range(3000)]
    keys = list(dict.fromkeys(keys))
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    got = {r.k: r.pos for r in global_row_number(df, ["k"], "pos").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_connected_components_match_union_find(spark):
    random.seed(3)
    nodes = [f"n{i:04d}" for i in range(300)]
    members = [(random.randint(0, 3), f"g{random.randint(0, 150)}", random.choice(nodes))
               for _ in range(400)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for y, g, n in members:
        groups.setdefault((y, g), []).append(n)
    for ns in groups.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp_members = {}
    for n in nodes:
        comp_members.setdefault(find(n), []).append(n)
    expected = {n: min(comp_members[find(n)]) for n in nodes}
    ndf = spark.createDataFrame([(n,) for n in nodes], "ndc string")
    mdf = spark.createDataFrame(members, "year int, lookup string, ndc string")
    got = {r.ndc: r.component for r in linked_components(ndf, mdf).collect()}
    assert got == expected


def test_a_long_chain_is_one_component(spark):
    nodes = list(range(500))
    random.Random(5).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:])) + [(1000, 1001), (1001, 1001), (None, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{n: 0 for n in nodes}, 1000: 1000, 1001: 1000}


def test_components_of_few_edges_stay_in_few_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        edges = spark.range(200).selectExpr("id AS a", "id + 1000 AS b")
        found = connected_components(edges)
        rows = {r.node: r.component for r in found.where("node >= 1000").collect()}
        partitions = found.where("node >= 1000 AND component < node").rdd.getNumPartitions()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert rows == {i + 1000: i for i in range(200)}
    assert partitions <= 4 * spark.sparkContext.defaultParallelism


def test_results_ignore_partitioning(spark, small_dir):
    base = {tuple(r) for r in jobs.drug_directory(spark, small_dir).collect()}
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {tuple(r) for r in jobs.drug_directory(spark, small_dir).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        many = {tuple(r) for r in jobs.drug_directory(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert base == one == many


def test_source_row_order_is_total(spark, small_dir):
    df = jobs.source_row_order(spark, small_dir)
    rows = df.collect()
    seqs = sorted(r.seq for r in rows)
    assert seqs == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: (r.year, r.manifest_pos, r.line_no))
    assert [r.seq for r in ordered] == seqs


def test_directory_keys_unique(spark, small_dir):
    d = jobs.drug_directory(spark, small_dir)
    assert d.count() == d.select("ndc").distinct().count()
