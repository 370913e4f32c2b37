"""Find benchmark passages in documents by an exact, prefix-filtered join of word windows.

A window of a benchmark item occurs only where all of its words occur, so one
necessary word is enough to find it: the one that is rarest in the documents.
Documents are joined to the windows on that word alone. A candidate then has to lie
within the text and to equal the window word by word. Everything runs on built-in
functions, in one pass over the documents for the word counts and one for the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcollate.session import cut_lineage

BROADCAST_ROWS = 200_000  # windows or words held by an executor at a time, about 50 MB
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ROW_MARK = "\n"  # stands for the document itself among its words


def words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lower, SEPARATORS, -1), "")


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(window, n_words, items): each distinct run of ``size`` item words, or a shorter item
    as a whole, with the items that hold it."""
    item = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("words"))
    item = item.where(F.size("words") > 0).withColumn("n_words", F.least(F.size("words"), F.lit(size)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("n_words") + 1)
    runs = F.transform(starts, lambda at: F.array_join(F.slice("words", at, F.col("n_words")), " "))
    return item.select("item", "n_words", F.explode(runs).alias("window")).groupBy("window", "n_words").agg(
        F.collect_set("item").alias("items"))


def word_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, count): how often the documents hold each word of ``vocabulary``."""
    # The outer form keeps the optimizer from splitting every text again in a filter.
    found = docs.select(F.explode_outer(words(F.col("text"))).alias("word"))
    if vocabulary.count() <= BROADCAST_ROWS:
        return found.join(F.broadcast(vocabulary), "word").groupBy("word").count()
    return found.groupBy("word").count().join(vocabulary, "word")


def necessary_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with the ``word`` of each that is rarest in the documents and its place
    ``at`` in the window. Windows with a word that no document has are left out."""
    placed = windows.select("window", F.posexplode(F.split("window", " ")).alias("at", "word"))
    vocabulary = cut_lineage(placed.select("word").distinct())
    counts = cut_lineage(word_counts(docs, vocabulary))
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")).alias("rarest")
    chosen = placed.join(counts, "word", "left").groupBy("window").agg(rarest).where("rarest.count > 0")
    return windows.join(chosen.select("window", "rarest.word", "rarest.at"), "window")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Where documents (doc_id, text) repeat ``size`` successive words of an item (item_id, text).

    Returns one row per document: doc_id, n_words, items (sorted item_ids, as text, of
    all items with an occurring window) and spans (first word from 0, n_words) of the
    words inside any occurrence; neighbouring occurrences are one span. An item of fewer
    words must occur whole, and one without words never does. NULL texts have no words;
    items without an id share the id ''. Repeated rows have repeated results. Only
    ``doc_id``, ``item_id`` and ``text`` are read.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    windows = cut_lineage(necessary_words(docs, item_windows(benchmark, size)))
    marked = F.concat(words(F.col("text")), F.array(F.lit(ROW_MARK)))
    texts = docs.select("doc_id", F.xxhash64("text").alias("key"), marked.alias("words"))
    placed = texts.select("*", F.posexplode_outer("words").alias("position", "word"))
    mark = docs.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("window"), F.lit(0).alias("length"), F.lit(None).cast("array<string>").alias("items"),
        F.lit(ROW_MARK).alias("word"), F.lit(0).alias("at"))
    windows = windows.withColumnRenamed("n_words", "length")
    # More windows than an executor should hold are joined in several passes.
    passes = -(-windows.count() // BROADCAST_ROWS) or 1
    part = F.pmod(F.xxhash64("window"), F.lit(passes))
    tables = [windows.where(part == i) for i in range(passes)]
    tables[0] = tables[0].unionByName(mark)
    first = F.col("position") - F.col("at")
    equal = F.array_join(F.slice("words", first + 1, F.col("length")), " ") == F.col("window")
    occurs = F.col("window").isNull() | ((first >= 0) & (first + F.col("length") < F.size("words")) & equal)
    found = [
        placed.join(F.broadcast(table), "word").where(occurs).select(
            "doc_id", "key", (F.size("words") - 1).alias("n_words"), "items", F.col("window").isNull().alias("is_row"),
            F.when(F.col("window").isNotNull(), F.struct(first.alias("first"), "length")).alias("place"))
        for table in tables
    ]
    return _per_document(reduce(DataFrame.unionByName, found))


def _per_document(found: DataFrame) -> DataFrame:
    per_text = found.groupBy("doc_id", "key", "n_words").agg(
        F.count_if("is_row").cast("int").alias("copies"), F.collect_set("place").alias("places"), F.collect_set("items").alias("items"))
    hit = F.flatten(F.transform("places", lambda p: F.sequence(p["first"], p["first"] + p["length"] - 1)))
    per_text = per_text.withColumn("hit", F.array_sort(F.array_distinct(hit)))
    begins = F.filter("hit", lambda p, i: (i == 0) | (F.get("hit", i - 1) != p - 1))
    ends = F.filter("hit", lambda p, i: (i == F.size("hit") - 1) | (F.get("hit", i + 1) != p + 1))
    spans = F.zip_with(begins, ends, lambda a, b: F.struct(a, b - a + 1)).cast("array<struct<first:int,n_words:int>>")
    return per_text.select(
        "doc_id", "n_words", F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"), spans.alias("spans"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"),
    ).drop("copy")
