"""Find licence notices in documents and name their families.

Every paragraph is cut into overlapping windows of a few words, so that a notice
weighs the same in a long paragraph as in a short one. Each window is classified
by a sparse logistic regression over its words and word pairs, trained on templates
(names, notices and sentences of licence texts) and on windows of the corpus as the
unknown class. Each find is confirmed by comparing it with the templates of its family;
the probability that an unconfirmed find needs is calibrated on the windows of all
documents. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxcollate.llm.notices import NAMES, NOTICES, ORDINARY
from rxcollate.session import cut_lineage, new_work_dir

FAMILIES = ("unknown", *NOTICES)
WINDOW = 16  # most words that are classified together
STEP = 8  # words from one window of a paragraph to the next
BACKGROUND_ROWS = 4_000  # corpus windows that the unknown class is trained on
PLACES = 40  # corpus windows that every template is put into for training
FALSE_FINDS = 0.0005  # share of all windows that may be finds without a matching template
CONFIRMED_FROM = 0.6  # share of word pairs in common with a template


def words(text: Column) -> Column:
    """Lower-case words; letters, digits and non-ASCII characters."""
    return F.filter(F.split(F.lower(text), r"[^a-z0-9\x80-\x{10FFFF}]+"), lambda w: w != "")


def pairs(tokens: Column) -> Column:
    """Neighbouring words, joined."""
    joined = F.zip_with(tokens, F.slice(tokens, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(joined, lambda t: t.isNotNull())


def windows(tokens: Column) -> Column:
    """Overlapping runs of at most WINDOW words that cover all of ``tokens``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - WINDOW + STEP, F.lit(1)), F.lit(STEP))
    return F.when(F.size(tokens) <= WINDOW, F.array(tokens)).otherwise(
        F.transform(starts, lambda start: F.slice(tokens, start, WINDOW))
    )


def vectors(paragraphs: DataFrame) -> DataFrame:
    """Add ``features``, the normalized word and pair indicators of ``tokens``."""
    terms = paragraphs.withColumn("terms", F.concat("tokens", pairs(F.col("tokens"))))
    hashed = HashingTF(numFeatures=1 << 13, binary=True, inputCol="terms", outputCol="counts").transform(terms)
    return Normalizer(inputCol="counts", outputCol="features").transform(hashed).drop("terms", "counts")


def templates(spark: SparkSession) -> DataFrame:
    """(template, family, label, tokens) of every licence name and notice."""
    texts = [(family, text) for group in (NAMES, NOTICES) for family, own in group.items() for text in own]
    rows = [(i, family, float(FAMILIES.index(family)), text) for i, (family, text) in enumerate(texts)]
    table = spark.createDataFrame(rows, "template int, family string, label double, notice string")
    return table.select("template", "family", "label", words(F.col("notice")).alias("tokens"))


def template_matches(rows: DataFrame) -> DataFrame:
    """(window, family, template_match) for rows (window, tokens) that share word pairs with a
    family's templates: the largest share of the shorter one's pairs that both have."""
    def by_pair(df: DataFrame, size: str, *keys: str) -> DataFrame:
        runs = df.select(*keys, F.array_distinct(pairs(F.col("tokens"))).alias("runs"))
        return runs.select(*keys, F.size("runs").alias(size), F.explode("runs").alias("run"))

    known = by_pair(templates(rows.sparkSession), "_known", "template", "family")
    shared = by_pair(rows, "_own", "window").join(F.broadcast(known), "run")  # the templates of this library
    share = F.count(F.lit(1)) / F.least(F.first("_own"), F.first("_known"))
    return (
        shared.groupBy("window", "family", "template").agg(share.alias("share"))
        .groupBy("window", "family").agg(F.max("share").alias("template_match"))
    )


def windows_of(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, line, tokens) of every window of every line with words; lines
    count from 0 in ``paragraph``, and ``line`` tells those of repeated rows apart."""
    # Words are split inside the generator, so that later expressions read them ready-made.
    lines = F.transform(F.split(F.col("text").cast("string"), "\n", -1), words)
    split = docs.select("doc_id", F.posexplode(lines).alias("paragraph", "words")).where(F.size("words") > 0)
    split = split.withColumn("line", F.monotonically_increasing_id())
    return split.select("doc_id", "paragraph", "line", F.explode(windows(F.col("words"))).alias("tokens"))


def train(docs: DataFrame, background_rows: int = BACKGROUND_ROWS):
    """The fitted classifier; its unknown class learns from at most ``background_rows`` windows."""
    spark = docs.sparkSession
    share = min(1.0, background_rows / 4 / max(docs.count(), 1))  # of the documents, chosen by a hash
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    plain = windows_of(chosen).select("tokens").orderBy(F.xxhash64("tokens")).limit(background_rows)
    plain = cut_lineage(plain.withColumn("window", F.monotonically_increasing_id()))
    notices = template_matches(plain).where(F.col("template_match") >= CONFIRMED_FROM)
    plain = cut_lineage(plain.join(notices.select("window").distinct(), "window", "left_anti").select("tokens"))
    ordinary = spark.createDataFrame([(t,) for t in ORDINARY], "text string").select(F.lit(0.0).alias("label"), words(F.col("text")).alias("tokens"))
    pieces = templates(spark).select("label", "tokens").unionByName(ordinary)
    pieces = pieces.select("label", F.explode(windows(F.col("tokens"))).alias("tokens"))
    # Notices also stand inside other text: put each at changing places into some windows.
    some = [r.tokens for r in plain.limit(PLACES).collect()] or [[]]
    around = F.explode(F.array(*[
        F.struct(F.lit(i).alias("turn"), F.array(*map(F.lit, a)).cast("array<string>").alias("words")) for i, a in enumerate(some)
    ]))
    before = F.col("around.turn") % (WINDOW + 1 - F.least(F.size("tokens"), F.lit(WINDOW)))
    placed = F.concat(F.slice("around.words", F.lit(1), before), "tokens", F.slice("around.words", before + 1, F.lit(WINDOW)))
    inside = pieces.select("label", "tokens", around.alias("around")).select("label", F.slice(placed, 1, WINDOW).alias("tokens"))
    rows = plain.select(F.lit(0.0).alias("label"), "tokens").unionByName(inside).unionByName(pieces)
    return LogisticRegression(
        family="multinomial", maxIter=40, regParam=1e-4, elasticNetParam=0.5, standardization=False
    ).fit(cut_lineage(vectors(rows).select("label", "features").coalesce(2)))


def classify(paragraphs: DataFrame, model) -> DataFrame:
    """Add ``chances``, the probability of each of FAMILIES."""
    scored = model.transform(vectors(paragraphs))
    return scored.withColumn("chances", vector_to_array("probability")).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def licence_notices(docs: DataFrame, background_rows: int = BACKGROUND_ROWS) -> DataFrame:
    """Licence notices of all documents (doc_id, text), one row each.

    Returns doc_id, paragraph (line number from 0), family, probability,
    template_match (share of the shorter text's word pairs that window and nearest
    template have in common) and confirmed. A long paragraph has one row for each family
    found in it, with the figures of its best window. Finds that no template confirms are
    those of the highest probability, at most ``FALSE_FINDS`` of all windows. Documents
    without a notice, NULL and empty texts have no row; repeated rows have repeated finds.
    ``background_rows`` bounds the sample of windows that ordinary text is learned from.
    """
    spark, seen = docs.sparkSession, Observation()
    split = windows_of(docs).observe(seen, F.count(F.lit(1)).alias("windows"))
    likely = classify(split, train(docs, background_rows)).where(F.col("chances")[0] < 0.5)
    best = F.array_max(F.slice("chances", 2, len(NOTICES)))
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("chances", best).cast("int"))
    stored = new_work_dir(spark, "licence-windows")
    likely.select(
        "doc_id", "paragraph", "line", family.alias("family"), (1 - F.col("chances")[0]).alias("probability"), "tokens",
        F.monotonically_increasing_id().alias("window"),
    ).write.parquet(stored)
    likely = spark.read.parquet(stored)
    matched = likely.join(template_matches(likely.select("window", "tokens")), ["window", "family"], "left")
    matched = cut_lineage(matched.na.fill(0.0, ["template_match"]).withColumn("confirmed", F.col("template_match") >= CONFIRMED_FROM))
    unsure = matched.where(~F.col("confirmed"))
    spare = 1 - seen.get["windows"] * FALSE_FINDS / max(unsure.count(), 1)
    least = unsure.agg(F.percentile_approx("probability", max(spare, 0.0), 10_000)).first()[0] if spare > 0 else 0.0
    best = F.max(F.struct("confirmed", "probability", "template_match")).alias("best")
    return (
        matched.where(F.col("confirmed") | (F.col("probability") > F.lit(least or 0.0)))
        .groupBy("doc_id", "paragraph", "line", "family").agg(best)
        .select("doc_id", "paragraph", "family", "best.probability", "best.template_match", "best.confirmed")
    )
