"""Mix sources of documents to target weights.

Words are summed per source, targets are shared out by weight, and every source
gets a repetition rate. A document is taken floor(rate) times plus one more time
if a hash of it, seeded per source, falls below the rate's fraction. Only sums
per source are shuffled before the rates are joined back, in parts for large sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcollate.operators.ranking import global_row_number
from rxcollate.operators.skew_join import join_split
from rxcollate.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 64


def word_count(text: str | Column = "text") -> Column:
    """Number of words, split by ASCII white space; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, NULL last, get ``weights`` in turn. Together they
    take ``share`` of all words; a target stops at ``most`` times its source's size
    and the excess is shared again by weight until no target is above.
    """
    listed = sizes.withColumns({"no_source": F.col("source").isNull(), "name": F.coalesce("source", F.lit(""))})
    ranked = global_row_number(listed, ["no_source", "name"], "position")
    cycle = F.array(*[F.lit(w) for w in weights])
    ranked = cut_lineage(
        ranked.select("source", "source_size", F.element_at(
            cycle, ((F.col("position") - 1) % len(weights) + 1).cast("int")).alias("weight"))
    )
    room = most * F.col("source_size")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight; it only rises, so the loop ends
    while total:
        capped = room <= level * F.col("weight")
        full, weight = ranked.agg(
            F.sum(F.when(capped, room).otherwise(0.0)), F.sum(F.when(capped, 0).otherwise(F.col("weight")))
        ).first()  # one row
        risen = (share * total - full) / weight if weight else level
        if risen <= level:
            break
        level = risen
    return ranked.withColumn("target", F.least(room, F.lit(level) * F.col("weight"))).drop("weight")


def repetitions(sized: DataFrame, **options) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows (key, source, size).

    ``copies`` is the number of times the mix takes the row. Of ``SEEDS`` hash
    seeds a source uses the one whose extra copies come nearest to its target,
    which matters for sources of few documents. Reruns agree. Rows with equal key
    and source are taken alike. A source without words takes nothing.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes, **options))
    rated = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rated = rated.select(F.struct("source").alias("_s"), "source_size", "target", "rate")
    keyed = sized.withColumn("_s", F.struct("source"))  # a struct, so that a missing source finds its row
    joined = join_split(keyed, rated, ["_s"], "left")
    fraction = F.col("rate") - F.floor("rate")

    def draw(seed: Column) -> Column:
        """A number from 0 to 1, fixed by the row's key and the seed."""
        return F.pmod(F.xxhash64("key", seed), F.lit(1 << 30)) / float(1 << 30)

    extra = [
        F.sum(F.when(draw(F.lit(i)) < fraction, F.col("size")).otherwise(0)).alias(f"taken_{i}") for i in range(SEEDS)
    ]
    sums = joined.groupBy("_s").agg(F.first("target").alias("_t"), F.first("rate").alias("_r"), F.first("source_size").alias("_z"), *extra)
    want = F.col("_t") - F.floor("_r") * F.col("_z")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{i}") - want), F.lit(i).alias("seed")) for i in range(SEEDS)]))
    seeded = cut_lineage(rated.join(sums.select("_s", best["seed"].alias("seed")), "_s"))
    return (
        join_split(keyed, seeded, ["_s"], "left")
        .withColumn("copies", (F.floor("rate") + F.when(draw(F.col("seed")) < fraction, 1).otherwise(0)).cast("long"))
        .drop("_s", "rate", "seed")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, columns kept."""
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    sized = keyed.select(
        F.xxhash64(F.col("row.doc_id"), F.col("row.text")).alias("key"), F.col("row.source").alias("source"),
        word_count(F.col("row.text")).alias("size"),
    )
    chosen = repetitions(cut_lineage(sized), **options)
    copies = chosen.groupBy("key", F.struct("source").alias("_s")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = keyed.withColumns({"key": F.xxhash64("row.doc_id", "row.text"), "_s": F.struct("row.source")})
    return (
        rows.join(copies, ["key", "_s"])
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_n")).select("row.*")
    )
