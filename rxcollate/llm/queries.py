"""Corpus jobs over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcollate.llm import (
    decontamination,
    embedding_dedup,
    licenses,
    line_dedup,
    mixing,
    packing,
    quality,
    similarity_join,
    toxicity,
    warc,
)
from rxcollate.session import new_work_dir, read_table


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def deduplicated_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives and list the records read back."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", F.col("html").alias("payload"))
    path = new_work_dir(spark, "warc")
    warc.write_archives(pages, path)
    return warc.read_archives(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of 0.8 or more on five-word shingles."""
    return similarity_join.near_duplicate_components(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of sources takes each document, and the sources' targets."""
    docs = read_table(spark, tables_dir, "documents")
    sized = mixing.cut_lineage(docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"), "source", mixing.word_count("text").alias("size")
    ))
    return mixing.repetitions(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embedding vectors with a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one third of the labels, by a hash of doc_id, is never learned."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out)
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and its metadata, and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(docs, labels).select(
        "doc_id", *quality.SCORES, (F.col("quality_score") >= quality.KEEP_FROM).alias("keep")
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place already has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, with their families."""
    return licenses.licence_notices(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat ten successive words of a benchmark item."""
    found = decontamination.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["n_words"])
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
    )
