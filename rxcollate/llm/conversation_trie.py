"""A prefix trie of conversations, to see and reuse what they have in common.

Every turn gets a digest of the conversation up to it. Conversations are grouped by
the digests of whole blocks of turns first, so copies and long common beginnings
collapse after one comparison per block. Single turns are compared only inside blocks
where conversations with an equal beginning part, between one representative of each
group. Texts are read once; afterwards only digests move.

A node belongs to its smallest conversation. What a conversation owns is the end of its
path, so totals of subtrees come from sums along these ends and one aggregation,
however deep the trie is.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxcollate.session import cut_lineage

BLOCK_TURNS = 4
PIECE = 5_000  # conversation ids hashed at a time
SALTS = 32  # tasks over which the children of one node are spread
ROOT = b""


def turn_digests(turns: DataFrame, block_turns: int) -> DataFrame:
    """(conv_id, depth, digest, parent, start, words, is_last) of every turn.

    ``digest`` names the conversation up to the turn, ``parent`` up to the turn before
    and ``start`` up to the turn's block. A conversation streams through one task, however
    long it is; its turns are in order of turn (NULL first), role and text.
    """
    schema = "conv_id long, depth long, digest binary, parent binary, start binary, words long, is_last boolean"

    def run(batches):
        last = None  # the turn before, held back until it is known whether another follows
        for batch in batches:
            out = []
            for conv, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                follows = last is not None and last[0] == conv
                if last is not None:
                    out.append((*last, not follows))
                depth, parent, start = (last[1] + 1, last[2], last[4]) if follows else (1, ROOT, ROOT)
                if depth % block_turns == 1 or block_turns == 1:
                    start = parent
                text = text.encode()
                step = hashlib.blake2b(parent + b"%d " % len(role) + role.encode() + text, digest_size=16).digest()
                last = (conv, depth, step, parent, start, len(text.split()))  # bytes part at ASCII white space
            yield pd.DataFrame(out, columns=names)
        if last is not None:
            yield pd.DataFrame([(*last, True)], columns=names)

    names = [field.split()[0] for field in schema.split(", ")]
    texts = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    # By a hash, because adaptive execution may leave out a shuffle on the plain column when the
    # input is a union whose parts are each partitioned on it, though not alike.
    ordered = texts.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInPandas(run, schema)


def trie_nodes(turns: DataFrame, block_turns: int) -> DataFrame:
    """(digest, parent, depth, words, conv_id, n_convs) of every node below the root."""
    block = F.floor((F.col("depth") - 1) / block_turns).alias("block")
    closing = turns.where((F.col("depth") % block_turns == 0) | F.col("is_last"))
    groups = cut_lineage(closing.groupBy("start", "digest", block).agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")))
    # Beginnings that all conversations continue alike need no comparison of turns.
    alone = groups.groupBy("start").agg(F.count(F.lit(1)).alias("ways"), F.first("digest").alias("digest")).where("ways = 1")
    groups = groups.join(alone.select("digest", F.lit(True).alias("alone")), "digest", "left")
    shown = turns.select("conv_id", block, "digest", "parent", "depth", "words").join(
        groups.select("conv_id", "block", "n_convs", F.col("alone").isNotNull().alias("alone")), ["conv_id", "block"])
    columns = ["digest", "parent", "depth", "words"]
    parting = shown.where(~F.col("alone")).groupBy(*columns).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return shown.where("alone").select(*columns, "conv_id", "n_convs").unionByName(parting)


def ids_hashes(ends: DataFrame) -> DataFrame:
    """(digest, ends_sha256): SHA-256 of the ascending, comma-joined conv_ids of each digest.

    Ids are joined to pieces by many tasks; one hasher then reads the pieces in order.
    """

    def join(batches):
        for batch in batches:
            out = []
            digests, ids = batch["digest"].tolist(), batch["conv_id"].tolist()
            for digest, rows in groupby(range(len(ids)), digests.__getitem__):
                rows = list(rows)
                for at in range(rows[0], rows[-1] + 1, PIECE):
                    out.append((digest, ids[at], ",".join(map(str, ids[at : min(at + PIECE, rows[-1] + 1)]))))
            yield pd.DataFrame(out, columns=["digest", "first", "ids"])

    def hashed(batches):
        digest, hasher = None, None
        for batch in batches:
            out = []
            for own, ids in zip(batch["digest"], batch["ids"]):
                if own == digest:
                    hasher.update(b"," + ids.encode())
                    continue
                if digest is not None:
                    out.append((digest, hasher.hexdigest()))
                digest, hasher = own, hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=["digest", "ends_sha256"])
        if digest is not None:
            yield pd.DataFrame([(digest, hasher.hexdigest())], columns=["digest", "ends_sha256"])

    order = ["digest", "conv_id"]
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(join, "digest binary, first long, ids string")
    pieces = pieces.repartition("digest").sortWithinPartitions("digest", "first")
    return pieces.select("digest", "ids").mapInPandas(hashed, "digest binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), from the root at depth 0.

    A node is a distinct sequence of the first ``depth`` turns (role and text). Returns
    conv_id (smallest conversation that begins so), depth, parent_conv_id (of the node one
    turn shorter), n_convs (conversations that begin so), n_children, n_leaves (nodes
    without children in its subtree), saved_tokens (words that its subtree's conversations
    repeat: for each node the words of its last text times the conversations but one) and
    ends_sha256 (of the comma-joined ids of the conversations that end there).

    NULL roles and texts count as empty, and repeated rows as turns of their own. Rows
    without conv_id are left out. ``conversations`` may name further conv_ids, which have
    no turns and end at the root. Without any conversation there is no row.
    """
    turns = cut_lineage(turn_digests(turns, block_turns))
    ends = turns.where("is_last").select("digest", "conv_id")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        ends = ends.unionByName(named.join(ends, "conv_id", "left_anti").select(F.lit(ROOT).alias("digest"), "conv_id"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("digest"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = cut_lineage(trie_nodes(turns, block_turns).unionByName(root))

    salt = F.pmod(F.xxhash64("digest"), F.lit(SALTS))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("digest")).agg(
        F.count(F.lit(1)).alias("n_children"), F.collect_set(salt).alias("salts"))
    # What a conversation owns, summed from its end.
    own_end = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = nodes.join(children, "digest", "left").withColumns({
        "n_leaves": F.sum(F.col("n_children").isNull().cast("long")).over(own_end),
        "saved_tokens": F.sum((F.col("n_convs") - 1) * F.col("words")).over(own_end),
        "is_top": F.lead("depth").over(own_end).isNull(),
    })
    nodes = cut_lineage(nodes)
    tops = nodes.where("is_top AND depth > 0").select("conv_id", F.col("depth").alias("top"), "parent", "n_leaves", "saved_tokens", salt.alias("salt"))
    # Each such end also counts for all nodes above it.
    above = turns.join(tops, "conv_id").where("depth < top").select("digest", "n_leaves", "saved_tokens").unionByName(
        tops.select(F.lit(ROOT).alias("digest"), "n_leaves", "saved_tokens"))
    above = above.groupBy("digest").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
    owners = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.explode("salts").alias("salt"))
    parents = tops.join(owners, ["parent", "salt"]).select("conv_id", F.col("top").alias("depth"), "parent_conv_id")
    zero = F.lit(0).cast("long")
    return (
        nodes.join(above, "digest", "left").join(ids_hashes(ends), "digest", "left").join(parents, ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
            "n_convs", F.coalesce("n_children", zero).alias("n_children"),
            (F.col("n_leaves") + F.coalesce("more_leaves", zero)).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_tokens", zero)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
