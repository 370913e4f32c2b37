"""Hard negatives for contrastive training, from exact integer scores of packed vectors.

Components are whole numbers. Several candidates are packed into one vector of wide
numbers: each component is biased to be positive and gets a field of its own, so that
one multiplication per anchor component scores all of them, and the fields of the sum
are the exact scores (Kronecker substitution). The wide numbers are doubles of at most
52 bits, which keeps products exact and lets them run as matrix products.

Anchors are dealt to blocks of bounded size and candidates to stripes. A task streams a
stripe past a block of anchors in batches and keeps only the best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcollate.session import cut_lineage

BLOCK_ANCHORS = 20_000
STRIPE_ROWS = 2_000_000  # most candidates that one task compares with a block
TILE = 4_000_000  # scores held at a time
EXACT = 1 << 53  # doubles hold all whole numbers up to here
LOWEST = np.iinfo(np.int64).min


def whole_components(values: pd.Series, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, a row per vector; shorter vectors end in zeros.

    The result holds doubles, or Python integers where doubles would not be exact.
    """
    vectors = np.zeros((len(values), max(map(len, values), default=0)))
    for row, value in zip(vectors, values):
        row[: len(value)] = value
    if np.abs(vectors).max(initial=0) < EXACT / scale:
        return np.floor(vectors * scale)
    # Doubles from 2**53 are whole already.
    return np.array([[int(x) * scale if abs(x) >= EXACT else int(np.floor(x * scale)) for x in row] for row in vectors], dtype=object)


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products, a row per anchor; those beyond 64 bits become the nearest that fits."""
    size = max(anchors.shape[1], candidates.shape[1])
    anchors, candidates = (np.pad(m, ((0, 0), (0, size - m.shape[1]))) for m in (anchors, candidates))
    bias = int(np.abs(candidates).max(initial=0))
    weight = int(np.abs(anchors).sum(axis=1).max(initial=0))
    bits = (4 * bias * weight + 1).bit_length()  # of a field, whose sum may have either sign
    fields = 52 // bits
    if not fields:
        whole = np.vectorize(int, otypes=[object])
        return np.clip(whole(anchors) @ whole(candidates).T, LOWEST + 1, -LOWEST - 1).astype(np.int64)
    rows = -(-len(candidates) // fields)
    biased = np.zeros((fields * rows, size))
    biased[: len(candidates)] = candidates + bias
    place = 2.0 ** (bits * np.arange(fields))
    packed = np.tensordot(place, biased.reshape(fields, rows, size), 1)
    half = 1 << (bits - 1)  # added to each field, so that none borrows from the next
    sums = (anchors.astype(float) @ packed.T + half * place.sum()).astype(np.int64)
    found = np.concatenate([(sums >> (bits * i)) & ((1 << bits) - 1) for i in range(fields)], axis=1)[:, : len(candidates)]
    return found - (half + bias * anchors.sum(axis=1).astype(np.int64)[:, None])


def highest(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` highest allowed scores of each row; of equal ones, the first."""
    left = np.where(allowed, scores, LOWEST)
    each, found = np.flatnonzero(allowed.any(axis=1)), []
    for _ in range(count):
        best = left[each].argmax(axis=1) if len(each) else each
        each, best = each[left[each, best] > LOWEST], best[left[each, best] > LOWEST]
        found.append((each, best))
        left[each, best] = LOWEST
    return tuple(np.concatenate(part) for part in zip(*found))


def score_limits(positive: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest whole score from ``low`` to ``high`` percent of ``positive``."""
    hundreds, rest = np.divmod(positive, 100)  # no overflow in the products
    return low * hundreds - (-low * rest) // 100, high * hundreds + high * rest // 100


def _tiles(anchors: pd.DataFrame, candidates: int) -> Iterator[slice]:
    step = max(1, TILE // max(candidates, 1))
    return (slice(at, at + step) for at in range(0, len(anchors), step))


def _stream(pairs: DataFrame, compare: Callable, group: list[str], count: int, scale: int, schema: str) -> DataFrame:
    """For each block and stripe, the first ``count`` rows of each ``group`` that ``compare``
    finds, by falling score, then rising id."""

    def best(found: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(found).sort_values(["score", "id"], ascending=[False, True])
        return rows.groupby(group).head(count)

    def run(batches):
        key, anchors, matrix, found = None, [], None, []
        for batch in batches:
            for own, part in batch.groupby(["block", "stripe"], sort=False):
                if own != key:
                    if found:
                        yield best(found)
                    key, anchors, matrix, found = own, [], None, []
                anchors += [part[part["is_anchor"]]]  # they come before the block's candidates
                part = part[~part["is_anchor"]].sort_values("id")
                if not len(part):
                    continue
                if matrix is None:
                    anchors = [pd.concat(anchors, ignore_index=True)]
                    matrix = whole_components(anchors[0]["vector"], scale)
                if len(anchors[0]):
                    found = [best([*found, *compare(anchors[0], matrix, part, whole_components(part["vector"], scale))])]
        if found:
            yield best(found)

    tasks = pairs.select("block", "stripe").distinct().count()
    dealt = pairs.repartition(max(tasks, 1), "block", "stripe").sortWithinPartitions("block", "stripe", F.desc("is_anchor"))
    return dealt.mapInPandas(run, schema)


def _positives(count: int) -> Callable:
    def compare(anchors, matrix, candidates, vectors):
        own = candidates.groupby("label").indices
        for label, rows in anchors.groupby("label").indices.items():
            columns = own.get(label, [])
            for tile in _tiles(rows, len(columns)):
                if not len(columns):
                    break
                ids, others = anchors["id"].to_numpy()[rows[tile]], candidates["id"].to_numpy()[columns]
                scores = packed_products(matrix[rows[tile]], vectors[columns])
                row, column = highest(scores, ids[:, None] != others, count)
                yield pd.DataFrame({"anchor_id": ids[row], "id": others[column], "score": scores[row, column]})

    return compare


def _negatives(count: int, low: int, high: int) -> Callable:
    def compare(anchors, matrix, candidates, vectors):
        labels = pd.factorize(pd.concat([anchors["label"], candidates["label"]]))[0]
        ids, others = anchors["id"].to_numpy(), candidates["id"].to_numpy()
        for tile in _tiles(anchors, len(others)):
            scores = packed_products(matrix[tile], vectors)
            other_label = labels[: len(ids)][tile, None] != labels[len(ids) :]
            known = anchors["positives"].iloc[tile].tolist()
            for i in range(max(map(len, known), default=0)):
                rows = np.array([k for k, p in enumerate(known) if len(p) > i])
                positive = np.array([(known[k][i]["id"], known[k][i]["score"]) for k in rows], dtype=np.int64)
                least, most = score_limits(positive[:, 1], low, high)
                own = scores[rows]
                allowed = other_label[rows] & (own >= least[:, None]) & (own <= most[:, None])
                row, column = highest(own, allowed, count)
                yield pd.DataFrame({
                    "anchor_id": ids[tile][rows[row]], "positive_id": positive[row, 0], "positive_score": positive[row, 1],
                    "id": others[column], "score": own[row, column]})

    return compare


def _first(found: DataFrame, group: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each group, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """Hard negatives of the anchors among ``vectors`` (vec_id, embedding, label).

    Each component x counts as floor(``scale`` * x), and scores are inner products. An
    anchor's positives are the ``positives`` highest-scoring other rows of its label.
    For each, the ``negatives`` highest-scoring rows of other labels follow whose score is
    ``low`` to ``high`` percent of the positive's. Equal scores go by smaller vec_id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without vec_id, label or vector, or with a NULL, NaN or infinite component,
    take no part. A repeated vec_id counts once, with its smallest label and vector. The
    missing components of shorter vectors are 0. ``is_anchor`` is a condition on vec_id.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = cut_lineage(rows.select(F.col("vec_id").alias("id"), "row.*", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    total, chosen = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    blocks = max(1, -(-chosen // BLOCK_ANCHORS))
    # Few blocks are compared in more stripes, to keep all cores busy.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    stripes = max(1, -(-total // STRIPE_ROWS), min(-(-2 * cores // blocks), total // 2_000))

    def pairs(anchors: DataFrame) -> DataFrame:
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        place = F.xxhash64("id")
        none = F.lit(None).cast("array<struct<id:long,score:long>>")
        left = anchors.select("*", F.pmod(place, F.lit(blocks)).alias("block"), every(stripes).alias("stripe"))
        right = rows.withColumn("is_anchor", F.lit(False)).select(
            "*", none.alias("positives"), every(blocks).alias("block"), F.pmod(place, F.lit(stripes)).alias("stripe"))
        return left.unionByName(right)

    anchors = rows.where("is_anchor")
    unpaired = anchors.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
    near = _stream(pairs(unpaired), _positives(positives), ["anchor_id"], positives, scale, "anchor_id long, id long, score long")
    near = _first(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _stream(
        pairs(cut_lineage(anchors.join(near, "id"))), _negatives(negatives, low, high), ["anchor_id", "positive_id"], negatives, scale,
        "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
