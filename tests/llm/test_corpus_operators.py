"""Corpus operators on small made-up rows: brute force, round trips and odd input."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from rxcollate.llm import embedding_dedup, licenses, line_dedup, mixing, packing, phrases, quality, similarity_join, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, component string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near copies, exact copies, a shared passage, and odd ones."""
    rng = random.Random(1)
    out = [words(rng, rng.randint(30, 90)) for _ in range(12)]
    base = words(rng, 250).split()
    for i in range(8):  # copies with one to eight changed words
        copy = list(base)
        for k in range(i + 1):
            copy[9 * k] = f"new{i}{k}"
        out.append(" ".join(copy))
    passage = words(rng, 60)
    out += [f"{words(rng, 9)}\n{passage}\n{words(rng, 7)}" for _ in range(4)]
    out += [None, "", " \t\n ", "one two", "ONE two", "one", "é ü ñ", "x " * 30_000, out[0], out[0].upper()]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "r", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA).repartition(3).cache()


def shingles(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    w = [x for x in w if x]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = similarity_join.near_duplicate_components(docs).collect()
    assert len(got) == len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 5


def test_copies_without_id_keep_the_links_of_their_text(spark):
    rng = random.Random(7)
    base = words(rng, 100)
    near = base.rsplit(" ", 1)[0] + " changed"
    # The copy without an id comes first, so it is the one that stands for the text.
    rows = [(None, base), (4, base), (3, near), (None, near), (9, words(rng, 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = similarity_join.near_duplicate_components(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (0, 3), (3, 3), (4, 3), (9, 9)]


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(8)
    a, b, c, d = (words(rng, 100) for _ in range(4))
    near = a.rsplit(" ", 1)[0] + " changed"
    rows = [(1, a), (1, a), (1, a), (2, near), (None, a), (2, b), (None, c), (None, c), (5, d), (6, None), (6, None), (None, " ")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "r", "c") for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(1, a), (2, b), (None, c), (5, d), (6, None), (6, None), (None, " ")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, want))


def test_repeated_passages_are_cut_once(docs, texts):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [got[i].removed_lines for i in range(20, 24)] == [[], [1], [1], [1]]
    lines = texts[21].split("\n")
    assert got[21].text == f"{lines[0]}\n{lines[2]}" and got[20].text == texts[20]
    assert got[24].text is None and got[24].n_lines == 0 and got[25].text == ""
    assert all(r.text == texts[i] for i, r in got.items() if not r.removed_lines)


def test_packing_holds_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces, room = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs.dropDuplicates(["doc_id"]), file).collect():
        pieces[r.doc_id].append(r)
        room[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for parts in room.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0  # full, or a power of two


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 50)) for i in range(2000)]
    got = mixing.repetitions(spark.createDataFrame(rows, "key long, source string, size long")).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    target, taken = {}, defaultdict(int)
    for r in got:
        target[r.source] = r.target
        taken[r.source] += r.copies * r.size
        assert r.target <= 2 * r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] for s in target)


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    vectors = np.concatenate((base, base[:20] * 3 + rng.normal(size=(20, 8)) * 0.15, base[:3]))
    rows = [(i, v.tolist(), int(i % 2 if i < 60 else (i - 60) % 2)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, base[0].tolist(), None)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.array([r[2] for r in rows[: len(vectors)]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table, cell_size=10).collect()}
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in rows[len(vectors) :])
    assert all(got[i].component_id <= np.flatnonzero(linked[i])[0] for i in range(len(vectors)))


def test_archives_round_trip(spark, tmp_path):
    large, trap = "p" * 1500, "a\r\n\r\nWARC/1.1\r\n" * 90
    pages = [(1, "http://a", large), (2, None, large), (3, "b c\r\n", trap), (4, "d", "small"), (5, "e", "small"), (6, "f", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, payload string")
    warc.write_archives(table, f"{tmp_path}/w", records_per_file=2)
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    for page, _, payload in pages:
        data = (payload or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 2}


def test_phrases_do_not_depend_on_offset():
    rng = random.Random(4)
    text = words(rng, 300)
    a, b, c = phrases.fingerprints([text, "shifted by some words " + text, words(rng, 300)])
    assert phrases.likeness(a, b) > 0.85 and phrases.likeness(a, c) < 0.1
    assert phrases.likeness(*phrases.fingerprints(["", ""])) == 1 and phrases.as_text(phrases.fingerprints([""])[0]) == ""


def labelled(spark, bad):
    """Invented documents, a third of them with a telling word."""
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        hit = i % 3 == 0
        rows.append((i, f"{words(rng, 20)} {bad if hit else 'fine'} {words(rng, 20)}", "en", "s", 1, "r", "c"))
        labels.append((i, int(hit)))
    rows += [(900, None, None, None, None, None, None), (901, "", "en", "s", 0, "r", "c")]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, label int")


def test_toxicity_on_held_out_rows(spark):
    docs, labels = labelled(spark, "grobian")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels.where("doc_id < 400")).collect()}
    assert len(got) == 602
    assert np.mean([(got[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)]) > 0.95
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark, "| | | |")
    good = labels.selectExpr("doc_id", "1 - label AS label").where("doc_id < 400")
    scored = quality.score_quality(docs, good)
    assert scored.columns == [*docs.columns, *quality.SCORES]
    got = {r.doc_id: r.quality_score for r in scored.collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 3 != 0) for i in range(400, 600)]) > 0.95


def test_licence_notices_are_found_and_named(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 30) + "\n" + words(rng, 12)) for i in range(150)]
    rows += [(500, "intro\nReleased under the MIT License.\nend"), (501, "Licensed under the Apache License, Version 2.0."), (502, None), (503, "")]
    got = licenses.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).where("confirmed").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {(500, 1, "mit"), (501, 0, "apache")}


def test_licence_notices_inside_long_lines_are_found(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, 30) + "\n" + words(rng, 120)) for i in range(150)]
    notices = [(family, text) for family, texts in licenses.NOTICES.items() for text in texts]
    want = set()
    for i, (family, text) in enumerate(notices):
        for k, (before, after) in enumerate(((0, 0), (40, 40), (97, 103), (203, 0))):
            rows.append((1000 + 10 * i + k, f"first line\n{words(rng, before)} {text} {words(rng, after)}"))
            want.add((1000 + 10 * i + k, 1, family))
    both = f"{words(rng, 50)} Released under the MIT License. {words(rng, 50)} All rights reserved. {words(rng, 9)}"
    rows += [(5000, both), (5000, both)]
    got = licenses.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).where("confirmed").collect()
    found = [(r.doc_id, r.paragraph, r.family) for r in got]
    assert want - set(found) == set()
    assert sorted(f for f in found if f[0] == 5000) == [(5000, 0, "mit")] * 2 + [(5000, 0, "reserved")] * 2
    assert {f[0] for f in found} == {w[0] for w in want} | {5000}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert similarity_join.near_duplicate_components(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 0


def test_mix_stage_keeps_columns_and_rows_whole(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
