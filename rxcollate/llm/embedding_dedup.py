"""Near-duplicate search over embedding vectors.

Spherical k-means, fitted on a bounded sample, assigns vectors to cells. A vector
is also shown to every other cell whose members it could reach at the threshold,
so the comparison within cells finds all pairs. Cells are compared as blocked
matrix products of bounded size, in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcollate.operators.components import connected_components
from rxcollate.session import cut_lineage

BLOCK = 2000


def unit_vectors(values: pd.Series) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    vectors = np.array([np.asarray(v, dtype=np.float64) for v in values]).reshape(len(values), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit centroids of at most ``cells`` cells."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 0, sums / np.where(length > 0, length, 1), centroids)
    return centroids


def fit_cells(distinct: DataFrame, cell_size: int, most_cells: int, sample_rows: int) -> dict[int, np.ndarray]:
    """Centroids per vector length, from at most ``sample_rows`` vectors chosen by hash."""
    count = distinct.count()
    cells = min(most_cells, -(-count // cell_size))
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).toPandas()["vector"]
    groups = sample.groupby(sample.map(len))
    return {int(n): spherical_kmeans(unit_vectors(v), max(1, cells)) for n, v in groups}


def _to_cells(distinct: DataFrame, fitted: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """(label, dims, cell, home, node, copies, vector): each vector in its own cell, and as
    a guest where a vector of that cell could be within reach."""
    centroids = distinct.sparkSession.sparkContext.broadcast(fitted)
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9  # distance of two unit vectors at the threshold

    def run(batches):
        for batch in batches:
            for dims, rows in batch.groupby(batch["vector"].map(len)):
                centres = centroids.value.get(dims)
                if centres is None:  # a length that the sample did not hold: one cell
                    centres = np.eye(1, dims)
                at = unit_vectors(rows["vector"]) @ centres.T
                home = at.argmax(axis=1)
                gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2)
                # A vector nearer to c than to its home h lies beyond their bisecting plane.
                shown = at[np.arange(len(rows)), home][:, None] - at <= reach * gaps[home]
                shown[np.arange(len(rows)), home] = True
                row, cell = np.nonzero(shown)
                out = rows.iloc[row].copy()
                out["dims"], out["cell"], out["home"] = dims, cell, cell == home[row]
                yield out[["label", "dims", "cell", "home", "node", "copies", "vector"]]

    return distinct.mapInPandas(
        run, "label string, dims int, cell int, home boolean, node long, copies long, vector array<double>"
    )


def _smallest_reachable(a: np.ndarray, b: np.ndarray, r: np.ndarray, c: np.ndarray):
    """For the nodes of both sides of a block, the smallest node reachable by its links."""
    while True:
        lower_b = b.copy()
        np.minimum.at(lower_b, c, a[r])
        lower_a = a.copy()
        np.minimum.at(lower_a, r, lower_b[c])
        if np.array_equal(lower_a, a) and np.array_equal(lower_b, b):
            return a, b
        a, b = lower_a, lower_b


def _compare(placed: DataFrame, threshold: float) -> DataFrame:
    """(node, n_links, partner): the links of each vector in its own cell, and edges that
    connect what a block connects, one per vector instead of one per pair."""
    cell = ["label", "dims", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(blocks, cell).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = placed.where("home").withColumn("other", every).withColumn("side", F.lit(0))
    right = placed.withColumn("other", F.col("own")).withColumn("own", every).withColumn("side", F.lit(1))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows["side"] == 0], rows[rows["side"] == 1]
        if not len(a) or not len(b):
            return pd.DataFrame({"node": [], "n_links": [], "partner": []})
        linked = unit_vectors(a["vector"]) @ unit_vectors(b["vector"]).T >= threshold
        nodes, others = a["node"].to_numpy(), b["node"].to_numpy()
        linked &= nodes[:, None] != others[None]
        root_a, root_b = _smallest_reachable(nodes, others, *np.nonzero(linked))
        own = pd.DataFrame({"node": nodes, "n_links": linked @ b["copies"].to_numpy(), "partner": root_a})
        seen = pd.DataFrame({"node": others, "n_links": 0, "partner": root_b})
        return pd.concat([own[own["n_links"] > 0], seen[seen["partner"] != seen["node"]]])

    schema = "node long, n_links long, partner long"
    columns = [*cell, "own", "other", "side", "node", "copies", "vector"]
    both = left.select(*columns).unionByName(right.select(*columns))
    return both.groupBy(*cell, "own", "other").applyInPandas(run, schema)


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, cell_size: int = 4000, most_cells: int = 1024, sample_rows: int = 20_000
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors of equal non-NULL label are linked at a cosine of ``threshold`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id reachable, and only that row is kept. Vectors that are NULL,
    empty or zero, or hold a NULL, NaN or infinite component, and vectors of
    different length, have no link. Equal vectors of a label are compared once.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("vector")
    )
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("key", F.when(usable, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    distinct = cut_lineage(
        rows.where("key IS NOT NULL").groupBy("label", "key").agg(
            F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
        .withColumn("node", F.xxhash64("label", "key"))
    )
    fitted = fit_cells(distinct, cell_size, most_cells, sample_rows)
    placed = _to_cells(distinct.select("label", "node", "copies", "vector"), fitted, threshold)
    found = cut_lineage(_compare(placed, threshold))
    return _assemble(rows, distinct, found)


def _assemble(rows: DataFrame, distinct: DataFrame, found: DataFrame) -> DataFrame:
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found, "node", "partner")
    named = (
        distinct.select("label", "key", "node", "copies").join(links, "node", "left").join(components, "node", "left")
        .select("label", "key", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component"))
    )
    placed = rows.select("vec_id", "label", "key").join(named, ["label", "key"], "left")
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    out = placed.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
