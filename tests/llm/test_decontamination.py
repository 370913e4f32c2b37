"""Benchmark passages in documents, against a search of every window in every text."""

import random
import re

import pytest

from rxcollate.llm import decontamination

DOCS = "doc_id long, text string, window string, word string, items string, n_words int, position string"
ITEMS = "item_id long, text string, words string, count long"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size=10):
    runs = {}
    for item, text, *_ in items:
        found = words(text)
        n = min(size, len(found))
        for at in range(len(found) - n + 1) if n else ():
            runs.setdefault(tuple(found[at : at + n]), set()).add(str(item) if item is not None else "")
    out = []
    for doc, text, *_ in docs:
        found, hit, whose = words(text), set(), set()
        for n in {len(r) for r in runs}:
            for at in range(len(found) - n + 1):
                if tuple(found[at : at + n]) in runs:
                    whose |= runs[tuple(found[at : at + n])]
                    hit |= set(range(at, at + n))
        spans = [(p, next(q for q in range(p, len(found) + 1) if q not in hit) - p) for p in sorted(hit) if p - 1 not in hit]
        out.append((doc, len(found), sorted(whose), spans))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_words, r["items"], [tuple(s) for s in r.spans]) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choices(["The", "fox", "Été", "7", "of", "löwe", "run", "ILL"], k=n))
    items = [(i, some(rng.randint(11, 25))) for i in range(12)]
    items += [(20, "short item"), (21, None), (22, " ,. "), (None, "no name of its own"), (3, some(15)), (23, "run " * 14), items[0]]
    texts = [some(60) for _ in range(20)]
    texts += [f"{some(5)}-{t.upper() if t.isascii() else t};{some(5)}" for _, t in items if t]
    texts += [None, "", "...", "short", "(Short, ITEM)", "run " * 5_000, "the é É", items[1][1] + " " + items[2][1], items[4][1][:-2]]
    docs = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, texts[25]), (None, texts[25]), (None, None)]
    return [(*d, "w", "\n", "i", 1, "p") for d in docs], [(*i, "x", 1) for i in items]


def test_overlaps_equal_brute_force(spark, tables):
    docs, items = tables
    got = decontamination.benchmark_overlaps(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS))
    assert result(got) == expected(docs, items)
    assert sum(bool(r[2]) for r in expected(docs, items)) > 15


def test_benchmarks_too_large_for_one_pass(spark, tables, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 70)
    docs, items = tables
    got = decontamination.benchmark_overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), size=4)
    assert result(got) == expected(docs, items, 4)


def test_empty_tables(spark, tables):
    docs, items = tables
    none = spark.createDataFrame([], ITEMS)
    assert result(decontamination.benchmark_overlaps(spark.createDataFrame(docs, DOCS), none)) == expected(docs, [])
    assert decontamination.benchmark_overlaps(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).count() == 0
