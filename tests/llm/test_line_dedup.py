"""Repeated runs of lines, against a search for every run at every earlier place."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from rxcollate.llm import line_dedup


def repeated_lines(texts, min_words):
    """Lines of each text that lie in a long enough run which stands at an earlier place too."""
    places, out = defaultdict(list), []
    for d, text in enumerate(texts):
        lines, removed = text.split("\n") if text is not None else [], set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(len(line.split()) for line in lines[a : b + 1]) >= min_words:
                    earlier = places[tuple(lines[a : b + 1])]
                    # Within a text, the earlier copy stays whole.
                    removed |= {i for i in range(a, b + 1) for e, start in earlier if e < d or i > start + b - a}
                    earlier.append((d, a))
        out.append(sorted(removed))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_removed_lines_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    lines = ["a", "b b", "", "c c c", "d d d d d d", "e", "f f f f f f f", "  "]
    texts = ["\n".join(rng.choices(lines[: rng.choice([2, 4, 8])], k=rng.randint(0, 16))) for _ in range(40)]
    texts += [None, "", "q q q q q q", "p p\nq q q q q q", "p p\nq q q q q q\na", texts[3], "a\n" * 30]
    docs = spark.createDataFrame([(i, t, 5, "r") for i, t in enumerate(texts)], "doc_id long, text string, n_lines int, removed_lines string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs.repartition(3), 6).collect()}
    expected = repeated_lines(texts, 6)
    assert [got[i].removed_lines for i in range(len(texts))] == expected
    assert expected[43] == [1] and expected[44] == [0, 1]  # the line before is repeated only with the second text
    for i, text in enumerate(texts):
        left = None if text is None else "\n".join(line for k, line in enumerate(text.split("\n")) if k not in expected[i])
        assert got[i].text == left and got[i].n_lines == (0 if text is None else text.count("\n") + 1)


def test_stage_keeps_columns_that_clash(spark):
    passage = "word " * 60
    rows = [(1, passage, 300, "x", 7), (2, "own\n" + passage, 304, "y", 8), (3, passage, 300, None, 9), (4, None, None, "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, removed_lines string, n_lines int")
    got = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [rows[0], (2, "own", 3, "y", 8), rows[3]]
