"""Delete runs of lines that an earlier place already has.

Winnowing over line hashes: a window is a shortest run of lines with ``min_words`` words,
from its first line on or up to its last. The smallest line hash of each window is a
fingerprint. Equal windows have equal fingerprints, so only places whose fingerprint
occurs elsewhere too can be repeats. There the match is extended both ways to the windows
around the fingerprint, which are then compared whole. Every line of a repeated run
lies in such a window, so all places but the first lose exactly the repeated lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcollate.llm.words import NOT_SPACE, mix, span_hashes, spans, text_blocks
from rxcollate.session import cut_lineage

MIN_WORDS = 50
SALTS = 32
EXACT_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and number of words of every line, and each document's first line."""
    breaks = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, offsets[1:])))
    first_line = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    if len(data) == 0:
        return np.zeros(len(begins), np.uint64), np.zeros(len(begins), np.int64), first_line
    words = spans(data, offsets, NOT_SPACE)[0]
    count = np.searchsorted(words, ends) - np.searchsorted(words, begins)
    return span_hashes(EXACT_BYTES[data], begins, ends), count, first_line


def line_hashes(docs: DataFrame) -> DataFrame:
    """(doc_id, key, lines, words): line hashes and word counts of every row's text."""

    def run(batches):
        for batch in batches:
            hashes, counts, ends = [], [], [np.zeros(1, np.int64)]
            for _, _, data, offsets in text_blocks(batch.column("text")):
                h, c, first = _lines(data, offsets)
                hashes.append(h.view(np.int64))
                counts.append(c.astype(np.int32))
                ends.append(first[1:] + ends[-1][-1])
            if not hashes:
                continue
            ends = pa.array(np.concatenate(ends).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(hashes))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts)))],
                names=["doc_id", "key", "lines", "words"],
            )

    return docs.select("doc_id", "key", "text").mapInArrow(
        run, "doc_id long, key long, lines array<long>, words array<int>"
    )


def window_minima(lines: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, lowest) of all windows of a document; ``lowest`` is the place of the smallest hash."""
    total = np.concatenate(([0], np.cumsum(words, dtype=np.int64)))
    each = np.arange(len(lines))
    end = np.searchsorted(total, total[:-1] + min_words) - 1  # from each line on
    start = np.searchsorted(total, total[1:] - min_words, side="right") - 1  # up to each line
    ahead, back = end < len(lines), start >= 0
    runs = np.concatenate((each[ahead] << 32 | end[ahead], start[back] << 32 | each[back]))
    runs = np.unique(runs)
    first, last = runs >> 32, runs & 0xFFFFFFFF
    if not len(runs):
        return first, last, first
    # The smallest hash, and of equal ones the first: ranks order hashes, then places.
    rank = np.empty(len(lines) + 1, dtype=np.int64)
    order = np.argsort(lines, kind="stable")
    rank[order] = each
    rank[-1] = len(lines)
    lowest = np.minimum.reduceat(rank, np.stack((first, last + 1), axis=1).ravel())[::2]
    return first, last, order[lowest]


def fingerprints(lined: DataFrame, min_words: int) -> DataFrame:
    """(mark, doc_id, key, at): the line hashes that are smallest in some window, and their places."""

    def run(batches):
        for batch in batches:
            rows, marks, places = [], [], []
            for row, (lines, words) in enumerate(zip(batch.column("lines"), batch.column("words"))):
                lines = lines.values.to_numpy()
                at = np.unique(window_minima(lines, words.values.to_numpy(), min_words)[2])
                rows.append(np.full(len(at), row))
                marks.append(lines[at])
                places.append(at.astype(np.int32))
            if rows:
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(marks)), batch.column("doc_id").take(row), batch.column("key").take(row), pa.array(np.concatenate(places))],
                    names=["mark", "doc_id", "key", "at"])

    return lined.mapInArrow(run, "mark long, doc_id long, key long, at int")


def windows(marked: DataFrame, min_words: int) -> DataFrame:
    """(window, doc_id, key, first, last): the windows around the given places ``at`` of
    documents, named by their content."""

    def run(batches):
        for batch in batches:
            rows, found = [], []
            for row, (lines, words, at) in enumerate(zip(*(batch.column(c) for c in ("lines", "words", "at")))):
                lines = lines.values.to_numpy().view(np.uint64)
                first, last, lowest = window_minima(lines.view(np.int64), words.values.to_numpy(), min_words)
                shared = np.isin(lowest, at.values.to_numpy())
                first, last = first[shared], last[shared]
                rows.append(np.full(len(first), row))
                found.append((mix(span_hashes(lines, first, last + 1) + (last - first).astype(np.uint64)), first, last))
            if rows:
                row = pa.array(np.concatenate(rows))
                name, first, last = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), batch.column("doc_id").take(row), batch.column("key").take(row),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    names=["window", "doc_id", "key", "first", "last"])

    return marked.select("doc_id", "key", "lines", "words", "at").mapInArrow(run, "window long, doc_id long, key long, first int, last int")


def repeated(places: DataFrame, name: str, place: Column) -> DataFrame:
    """``places`` whose ``name`` occurs at several places, with the ``origin``, the first of them.

    Places of a common name are spread over SALTS tasks.
    """
    salt = F.pmod(F.xxhash64("doc_id", "key"), F.lit(SALTS)).alias("salt")
    known = places.groupBy(name).agg(F.min(place).alias("origin"), F.max(place).alias("final"), F.collect_set(salt).alias("salts"))
    known = known.where("origin != final").select(name, "origin", F.explode("salts").alias("salt"))
    return places.select("*", salt).join(known, [name, "salt"]).drop("salt")


def repeated_runs(lined: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, key, runs): for documents with repeated runs, their [first, last] lines."""
    document = ["doc_id", "key"]
    marks = cut_lineage(fingerprints(lined, min_words))
    shared = repeated(marks, "mark", F.struct(*document, "at")).groupBy(*document).agg(F.collect_set("at").alias("at"))
    marked = lined.dropDuplicates(document).join(shared, document)
    place = F.struct(*document, "first", "last")
    later = repeated(cut_lineage(windows(marked, min_words)), "window", place).where(place != F.col("origin"))
    # Where a document repeats itself with overlap, the first copy stays whole.
    own = (F.col("doc_id") == F.col("origin.doc_id")) & (F.col("key") == F.col("origin.key"))
    later = later.withColumn("first", F.when(own, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first")))
    return later.where("first <= last").groupBy(*document).agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated runs cut from ``text``, and ``n_lines``, ``removed_lines`` (their
    numbers, from 0) added; input columns of these two names are replaced.

    A line is deleted when it lies in a run of whole lines with ``min_words`` words or more
    that also occurs at an earlier place, by (doc_id, line). Where a document overlaps with
    its own earlier copy, that copy stays. Rows equal in doc_id and text are one document and
    treated alike. A NULL text stays NULL and has no lines; a NULL doc_id comes first.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row).select(
        "row", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
        F.xxhash64("row.text").alias("key"), F.col("row.text").cast("string").alias("text"),
    )
    lined = cut_lineage(line_hashes(keyed))
    runs = repeated_runs(lined, min_words)
    cut = F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))))
    cleaned = keyed.join(runs, ["doc_id", "key"], "left").withColumn("removed", cut).withColumn("lines", F.split("text", "\n", -1))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed"), lambda i: F.get("lines", i))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long")
    return cleaned.select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_lines", "removed_lines")],
        n_lines.alias("n_lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )
