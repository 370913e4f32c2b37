"""Document quality by co-training two classifiers.

One classifier reads the words of a text, the other only its metadata: source,
language, length and layout. In each round both label the unlabelled documents
they are surest of, and the other one learns from these labels too. Labelled
documents kept aside calibrate both, and the calibrated views are averaged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcollate.llm.linear_model import BITS, Ftrl, SparseScorer, feature_lists, platt, probability, seen_often
from rxcollate.llm.toxicity import labelled_sample
from rxcollate.llm.words import NOT_SPACE, text_blocks

GRAMS = ((1, 1), (2, 1))
ROUNDS = 2
LABELLED_ROWS = 6_000
UNLABELLED_ROWS = 3_000
CONFIDENT = 0.1  # share of the unlabelled documents that a view labels per round and class
KEEP_FROM = 0.5  # calibrated probability from which a document is kept


def metadata_features(docs: DataFrame) -> DataFrame:
    """Add ``meta``: hashed metadata features of every row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    length = F.char_length(text)
    lines = F.size(F.split(text, "\n", -1))

    def share(pattern: str):
        return F.floor(20 * (length - F.char_length(F.translate(text, pattern, ""))) / F.greatest(length, F.lit(1)))

    facts = {
        "source": F.col("source"), "lang": F.col("lang"), "length": F.floor(F.log2(length + 1)),
        "line": F.floor(2 * F.log2(length / lines + 1)), "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "marks": share("!?#$%&*|<>{}[]=+_~^@/\\"), "digits": share("0123456789"), "stops": share(".,;:"),
    }
    hashed = [F.pmod(F.xxhash64(F.lit(k), v.cast("string")), F.lit(1 << BITS)).cast("int") for k, v in facts.items()]
    return docs.withColumn("meta", F.array(*hashed))


def co_train(text_rows: list, meta_rows: list, labels: np.ndarray, rounds: int = ROUNDS) -> list[tuple]:
    """Two models (features, weights, bias) with calibration folded in; a label of -1 is unknown."""
    known, unknown = np.flatnonzero(labels >= 0), np.flatnonzero(labels < 0)
    aside, known = known[::5], np.delete(known, np.s_[::5])
    views = (seen_often(text_rows, 3), meta_rows)
    settings = ({}, {"l1": 1.0, "alpha": 0.5})
    taught: list[dict] = [{}, {}]
    models = [None, None]
    for round_ in range(rounds + 1):
        for v, rows in enumerate(views):
            at = np.concatenate((known, np.array(list(taught[v]), dtype=np.int64)))
            y = np.concatenate((labels[known], list(taught[v].values())))
            models[v] = SparseScorer(*Ftrl(**settings[v]).fit([rows[i] for i in at], y).sparse())
        if round_ == rounds or not len(unknown):
            break
        for v, rows in enumerate(views):
            p = probability(models[v].logits([rows[i] for i in unknown]))
            order, most = np.argsort(p, kind="stable"), max(1, int(CONFIDENT * len(unknown)))
            for label, surest in ((0, order[:most]), (1, order[::-1][:most])):
                sure = surest[np.abs(p[surest] - label) < 0.1]
                taught[1 - v].update({int(unknown[i]): label for i in sure})
    out = []
    for model, rows in zip(models, views):
        slope, shift = platt(model.logits([rows[i] for i in aside]), labels[aside]) if len(aside) else (1.0, 0.0)
        at = np.flatnonzero(model.dense)
        out.append((at, slope * model.dense[at], slope * model.bias + shift))
    return out


def train(sample: DataFrame) -> list[tuple]:
    """Co-train on (text, meta, label) rows in one task; returns both models."""

    def run(batches):
        texts, metas, labels = [], [], []
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                texts += feature_lists(data, offsets, GRAMS, NOT_SPACE)
            metas += [np.unique(m) for m in batch.column("meta").to_pylist()]
            labels += batch.column("label").to_pylist()
        for view, (at, weights, bias) in enumerate(co_train(texts, metas, np.array(labels, dtype=np.int64))):
            frame = pd.DataFrame({"view": view, "feature": np.append(at, -1), "weight": np.append(weights, bias)})
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    rows = sample.select("doc_id", "text", "meta", "label").repartition(1).sortWithinPartitions("doc_id", "text")
    model = rows.select("text", "meta", "label").mapInArrow(run, "view long, feature long, weight double").toPandas()
    out = []
    for view in (0, 1):
        own = model[model["view"] == view]
        weights = own[own["feature"] >= 0]
        out.append((weights["feature"].to_numpy(), weights["weight"].to_numpy(), float(own.loc[own["feature"] == -1, "weight"].sum())))
    return out


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``text_score``, ``metadata_score`` and ``quality_score`` added.

    ``docs`` holds doc_id, text, source and lang; ``labels`` (doc_id, label) marks good
    documents 1 and bad ones 0. At most LABELLED_ROWS labelled and UNLABELLED_ROWS
    other documents are used for training. Scores run from 0 to 1 and are
    calibrated probabilities of being good; any column may be NULL.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    plain = docs.select(row).select(
        "row", F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.text").cast("string").alias("text"),
        F.col("row.source").alias("source"), F.col("row.lang").alias("lang"),
    )
    featured = metadata_features(plain).drop("source", "lang")
    narrow = featured.select("doc_id", "text", "meta")
    others = narrow.select("doc_id").distinct().join(labels.select("doc_id"), "doc_id", "left_anti")
    others = others.withColumn("label", F.lit(-1))
    sample = labelled_sample(narrow, labels, LABELLED_ROWS).unionByName(
        labelled_sample(narrow, others, UNLABELLED_ROWS)
    )
    models = docs.sparkSession.sparkContext.broadcast(train(sample))

    def run(batches):
        by_text, by_meta = (SparseScorer(*m) for m in models.value)
        for batch in batches:
            found = [by_text.block_logits(data, offsets, GRAMS, NOT_SPACE) for _, _, data, offsets in text_blocks(batch.column("text"))]
            a = np.concatenate(found) if found else np.zeros(0)
            b = by_meta.logits([np.unique(m) for m in batch.column("meta").to_pylist()])
            scores = [pa.array(probability(x)) for x in (a, b, (a + b) / 2)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *scores], names=["row", *SCORES])

    schema = featured.select("row").schema
    for name in SCORES:
        schema = schema.add(name, "double")
    scored = featured.select("row", "text", "meta").mapInArrow(run, schema)
    return scored.select("row.*", *SCORES)


SCORES = ("text_score", "metadata_score", "quality_score")
