"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; it is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcollate.llm import line_dedup, mixing, packing, quality, queries, similarity_join
from rxcollate.session import new_work_dir, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(docs, labels).where(F.col("quality_score") >= quality.KEEP_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; documents left without words go."""
    cleaned = line_dedup.remove_repeated_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    cut = F.size("removed_lines") > 0
    kept = cleaned.where(~cut | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("row.n_chars"))
    changed = {"text": F.col("text"), "n_chars": length}
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near-duplicates."""
    return similarity_join.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality", drop_low_quality),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed sequences."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
