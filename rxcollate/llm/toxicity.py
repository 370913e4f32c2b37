"""Toxicity scores from words and skip-grams, by FTRL-proximal logistic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcollate.llm.linear_model import Ftrl, SparseScorer, feature_lists, probability, seen_often
from rxcollate.llm.words import text_blocks

GRAMS = ((1, 1), (2, 1), (2, 2))  # words, pairs, and pairs with one word between
TRAINING_ROWS = 12_000


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Documents with their labels, at most ``rows`` different doc_ids chosen by hash."""
    chosen = labels.groupBy("doc_id").agg(F.max("label").alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id")  # bounded by ``rows``


def train(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a model to (text, label) rows in one task; returns its non-zero weights."""

    def run(batches):
        rows, labels = [], []
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                rows += feature_lists(data, offsets, GRAMS)
            labels += batch.column("label").to_pylist()
        at, weights, bias = Ftrl().fit(seen_often(rows, 3), labels).sparse()
        frame = pd.DataFrame({"feature": np.append(at, -1), "weight": np.append(weights, bias)})
        yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    # One bounded task; sorted, so that reruns learn the same.
    rows = sample.select(F.col("text").cast("string"), F.col("label").cast("int"), "doc_id").repartition(1)
    model = rows.sortWithinPartitions("doc_id", "text").select("text", "label").mapInArrow(run, "feature long, weight double").toPandas()
    bias = model.loc[model["feature"] == -1, "weight"].sum()
    model = model[model["feature"] >= 0]
    return model["feature"].to_numpy(), model["weight"].to_numpy(), float(bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, score), trained on ``labels`` (doc_id, label 0/1).

    The model learns from at most ``training_rows`` labelled documents and sees
    nothing but their texts. ``score`` is from 0 to 1, higher for likelier toxic;
    NULL and empty texts get the score of a text without evidence. Without any
    usable label every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(docs, labels, training_rows)))

    def run(batches):
        scorer = SparseScorer(*model.value)
        for batch in batches:
            found = [scorer.block_logits(data, offsets, GRAMS) for _, _, data, offsets in text_blocks(batch.column("text"))]
            scores = probability(np.concatenate(found)) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
