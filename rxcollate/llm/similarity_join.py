"""Exact Jaccard self-join of documents on word shingles, by PartEnum signatures.

The domain of shingles is split into parts and every document signs with the
content of enough parts that two documents of one size band at or above the
threshold must share a signature (``shingles.signatures``). The steps:

1. Name every document's shingle set; documents with equal sets are one node.
2. Send signatures to buckets, packed as numpy blocks; a bucket reports the
   groups of nodes that share a signature. Most signatures meet no other.
3. Check candidates against outlines of the shingle sets, then against the sets.
   Each group is compared with a few of its members at a time, and a group whose members are already
   connected is done, so a large group of copies costs one comparison per
   member instead of all pairs.
4. Connected components of the confirmed links.

The result is exact: no bucket, group or partner list is capped or sampled.
The list of common signatures only orders the signatures; any list gives the
same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcollate.llm.shingles import part_contents, set_name, shingle_set, signatures, single_shingles
from rxcollate.llm.words import hashed_words, mix, text_blocks
from rxcollate.operators.components import connected_components
from rxcollate.session import compact, stored

# A task holds several copies of its bucket's signatures, and of those it flushes, while it sorts them.
SIGNATURES_PER_BUCKET = 500_000
FLUSH_SIGNATURES = 500_000
OUTLINE_BITS = (6, 12)  # least and most cells of an outline, as powers of two
ENTRY = np.dtype([("signature", "<u8"), ("node", "<i8"), ("size", "<i4"), ("lead", "?")])


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, shingle set) of every row of a text column."""
    for first, end, data, offsets in text_blocks(column):
        words, begins = hashed_words(data, offsets)
        for i in range(end - first):
            yield first + i, shingle_set(words[begins[i] : begins[i + 1]], size)


def _outline(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of about as many cells, 255 standing for more."""
    bits = min(max(len(shingles).bit_length() - 1, OUTLINE_BITS[0]), OUTLINE_BITS[1])
    return np.minimum(np.bincount(mix(shingles) >> np.uint64(64 - bits), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _outlines_apart(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """By how many shingles the outlines of each pair differ; the finer one is made coarser."""
    cells = np.array([[len(x), len(y)] for x, y in zip(a, b)]).reshape(-1, 2)
    out = np.zeros(len(a), dtype=np.int64)
    for both in np.unique(cells, axis=0):
        rows = np.flatnonzero((cells == both).all(axis=1))
        left, right = (
            np.frombuffer(b"".join([side[i] for i in rows]), np.uint8)
            .reshape(len(rows), both.min(), -1).sum(axis=2, dtype=np.int32)
            for side in (a, b)
        )
        out[rows] = np.abs(left - right).sum(axis=1)
    return out


def row_key() -> Column:
    """Names a row of (doc_id, text) by both, so that rows without a doc_id have a name too."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def shingle_sets(docs: DataFrame, size: int = 5, with_shingles: bool = False) -> DataFrame:
    """(doc_id, key, node, n_shingles, outline or shingles) of every row; ``key`` is its
    ``row_key``, ``node`` names the set and is NULL where it is empty."""

    def run(batches):
        for batch in batches:
            found = [s for _, s in _sets(batch.column("text"), size)]
            columns = [
                batch.column("doc_id"),
                batch.column("key"),
                pa.array([set_name(s) if len(s) else None for s in found], pa.int64()),
                pa.array([len(s) for s in found], pa.int64()),
            ]
            names = ["doc_id", "key", "node", "n_shingles"]
            if with_shingles:
                ends = np.cumsum([0] + [len(s) for s in found]).astype(np.int32)
                values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
                names.append("shingles")
            else:
                columns.append(pa.array([_outline(s) if len(s) else None for s in found], pa.binary()))
                names.append("outline")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, key long, node long, n_shingles long, " + ("shingles array<long>" if with_shingles else "outline binary")
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), F.col("text").cast("string"))
    return rows.mapInArrow(run, schema)


def common_signatures(
    docs: DataFrame, percent: int, size: int, one_in: int = 16, seen: int = 3, most: int = 500_000
) -> np.ndarray:
    """Sorted signatures that ``seen`` or more different sets of a sample of one in
    ``one_in`` documents carry, the ``most`` frequent ones at most."""

    def run(batches):
        for batch in batches:
            found = {set_name(s): s for _, s in _sets(batch.column("text"), size) if len(s)}
            out = [x for s in found.values() for x in (*part_contents(s, percent), single_shingles(s))]
            values = np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values)], names=["signature"])

    # Rows are drawn by their text, so that copies of one text do not look common.
    texts = docs.select(F.col("text").cast("string")).where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)
    counts = compact(texts.distinct()).mapInArrow(run, "signature long").groupBy("signature").count()
    top = counts.where(F.col("count") >= seen).orderBy(F.desc("count"), "signature").limit(most)
    return np.sort(np.array([r.signature for r in top.select("signature").toLocalIterator()], np.int64).view(np.uint64))


def candidate_groups(docs: DataFrame, percent: int, size: int, buckets: int) -> DataFrame:
    """(group, node, size, lead): sets of nodes that share a signature, each set once per bucket."""
    common = docs.sparkSession.sparkContext.broadcast(common_signatures(docs, percent, size))

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.unique(np.concatenate(found))
        bucket = (entries["signature"] % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        begins = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        parts = np.split(entries[order], begins[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[begins]), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["bucket", "entries"],
        )

    def sign(batches):
        found, held = [], 0
        for batch in batches:
            for _, shingles in _sets(batch.column("text"), size):
                if len(shingles) == 0:
                    continue
                own, leads = signatures(shingles, percent, common.value)
                entries = np.empty(len(own), ENTRY)
                entries["signature"], entries["lead"] = own, leads
                entries["node"], entries["size"] = set_name(shingles), len(shingles)
                found.append(entries)
                held += len(own)
                if held >= FLUSH_SIGNATURES:
                    yield packed(found)
                    found, held = [], 0
        if found:
            yield packed(found)

    def meet(batches):
        blocks = [np.frombuffer(x, ENTRY) for b in batches for x in b.column("entries").to_pylist()]
        if not blocks:
            return
        entries = np.concatenate(blocks)
        del blocks
        entries = entries[np.lexsort((entries["node"], entries["signature"]))]
        same = entries["signature"][1:] == entries["signature"][:-1]
        fresh = np.concatenate(([True], ~(same & (entries["node"][1:] == entries["node"][:-1]))))
        entries = entries[fresh]
        signature = entries["signature"]
        begins = np.flatnonzero(np.concatenate(([True], signature[1:] != signature[:-1])))
        counts = np.diff(np.append(begins, len(entries)))
        # Different signatures shared by the same nodes, led by the same, are one group.
        named = entries["node"].view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + entries["lead"]
        names = np.add.reduceat(named**3, begins)
        _, kept = np.unique(names, return_index=True)
        kept = kept[(counts[kept] > 1) & np.logical_or.reduceat(entries["lead"], begins)[kept]]
        chosen = np.zeros(len(begins), dtype=bool)
        chosen[kept] = True
        rows = np.repeat(chosen, counts)
        group = np.repeat(names, counts)[rows].view(np.int64)
        entries = entries[rows]
        for i in range(0, len(group), 100_000):
            part = entries[i : i + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[i : i + 100_000]), pa.array(np.ascontiguousarray(part["node"])),
                 pa.array(np.ascontiguousarray(part["size"])), pa.array(np.ascontiguousarray(part["lead"]))],
                names=["group", "node", "size", "lead"],
            )

    signed = docs.select(F.col("text").cast("string")).mapInArrow(sign, "bucket int, entries binary")
    return signed.repartition(buckets, "bucket").mapInArrow(meet, "group long, node long, size int, lead boolean")


def _possible(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The (a, b) that may reach the threshold: sets differ in at least as many shingles as
    their outlines do, so pairs whose outlines differ too much are ruled out exactly."""

    def run(batches):
        for batch in batches:
            apart = _outlines_apart(batch.column("oa").to_pylist(), batch.column("ob").to_pylist())
            both = batch.column("na").to_numpy() + batch.column("nb").to_numpy()
            near = apart * (100 + percent) <= (100 - percent) * both
            yield batch.select(["a", "b"]).filter(pa.array(near))

    left = outlines.select(F.col("node").alias("a"), F.col("n_shingles").alias("na"), F.col("outline").alias("oa"))
    right = outlines.select(F.col("node").alias("b"), F.col("n_shingles").alias("nb"), F.col("outline").alias("ob"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "na", "nb", "oa", "ob")
    return compact(both).mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) whose shingle sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both))
        .select("a", "b")
    )


def _sets_of(docs: DataFrame, outlines: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of all nodes in ``pairs``, read from one document of each."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = outlines.join(nodes, "node", "left_semi").select("key", "node")
    texts = docs.withColumn("key", row_key()).join(wanted.select("key").distinct(), "key", "left_semi")
    sets = shingle_sets(texts, size, with_shingles=True).join(wanted, ["key", "node"], "left_semi")
    return stored(compact(sets.dropDuplicates(["node"]).select("node", "shingles")), "shingles")


def _pairs_with_first(members: DataFrame, centres: int, percent: int) -> DataFrame:
    """(a, b, members): nodes b of a group with those of its first ``centres`` leading nodes a
    that come before b, are not connected with it yet and are large enough to be similar;
    ``members`` counts the group."""
    counted = members.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("group")))
    c, m = members.where(F.col("lead") & (F.col("turn") <= centres)).alias("c"), counted.alias("m")
    return c.join(
        m,
        (F.col("c.group") == F.col("m.group")) & (F.col("c.turn") < F.col("m.turn"))
        & (F.col("c.component") != F.col("m.component"))
        & (F.col("c.size") * 100 >= F.col("m.size") * percent),
    ).select(F.col("c.node").alias("a"), F.col("m.node").alias("b"), "m.members")


def similar_nodes(docs: DataFrame, named: DataFrame, percent: int, size: int) -> DataFrame:
    """(node, component) of all nodes linked with another one; ``named`` is ``shingle_sets(docs)``."""
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    # A document has about a third as many signatures as shingles.
    buckets = max(16, int(total) // (3 * SIGNATURES_PER_BUCKET))
    groups = candidate_groups(docs, percent, size, buckets).distinct()
    # A node's turn comes after the leading nodes before it, smaller sets first. Among equally
    # large ones, those in the fewest groups come first: the fewer uncommon signatures a text
    # has, the closer it is to what others were copied from, so it links most of them at once,
    # and connected nodes are not compared again.
    groups = groups.withColumn("met", F.count(F.lit(1)).over(Window.partitionBy("node")))
    before = Window.partitionBy("group").orderBy("size", "met", "node").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.coalesce(F.count(F.when(F.col("lead"), 1)).over(before), F.lit(0)) + 1
    groups = stored(compact(groups.withColumn("turn", turn).drop("met")), "groups")
    met = named.join(groups.select("node").distinct(), "node", "left_semi")
    outlines = stored(compact(met.dropDuplicates(["node"])), "outlines")

    members = groups.withColumn("component", F.col("node"))
    checked = components = None
    centres = 0
    while True:
        pairs = _pairs_with_first(members, max(centres, 1), percent)
        if centres == 0:  # at first, every node meets only the head of its largest group
            pairs = pairs.groupBy("b").agg(F.max_by("a", F.struct("members", "a")).alias("a"))
        pairs = pairs.select("a", "b").distinct()
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = stored(compact(pairs), "pairs")
        checked = pairs if checked is None else checked.unionByName(pairs)
        likely = stored(_possible(pairs, outlines, percent), "likely-pairs")
        links = _confirmed(likely, _sets_of(docs, outlines, likely, size), percent)
        if components is not None:  # they stand for all links found before
            links = links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
        components = connected_components(links)
        members = (
            members.where(F.col("turn") > centres + F.when(F.col("lead"), 0).otherwise(1)).drop("component")
            .withColumn("turn", F.col("turn") - centres)
            .join(components, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        open_groups = members.groupBy("group").agg(
            F.min("component").alias("lo"), F.max("component").alias("hi")
        ).where("lo < hi").select("group")
        members = stored(compact(members.join(open_groups, "group", "left_semi")), "open-groups")
        if members.isEmpty():
            return components
        centres = 16 * centres or 8


def _placed(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """(doc_id, key, n_shingles, component) of every row; ``component`` is NULL without shingles."""
    docs = docs.select("doc_id", "text")
    named = stored(shingle_sets(docs, size), "sets")
    linked = similar_nodes(docs, named.where("node IS NOT NULL"), percent, size)
    return named.join(linked, "node", "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("component", "node").alias("component")
    )


def near_duplicate_components(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space, A-Z counting as a-z. Two
    documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` percent; ``component_id`` is the smallest
    doc_id reachable by links, the document's own included. Texts that are NULL,
    empty or white space have no shingles and no links. Repeated rows stay
    repeated; rows sharing a doc_id are linked only as their texts are, and a
    NULL doc_id never names a component unless all of it is NULL.
    """
    placed = _placed(docs, percent, size)
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates, that with the smallest
    doc_id; a row without doc_id stays only where no other has one. Texts without words all stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    kept = _placed(docs, percent, size).where("component IS NOT NULL").groupBy("component").agg(first.alias("first"))
    has_words = F.coalesce(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.where(has_words).select(row_key().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    # Repeated rows share a key. They are merged before the join, so that many of them do not meet in one task.
    single = rows.groupBy("key").agg(F.first("row").alias("row"))
    chosen = single.join(kept.select(F.col("first.key").alias("key")), "key", "left_semi").select("row.*")
    return chosen.unionByName(docs.where(~has_words))
