"""The conversation trie against one built from every beginning of every conversation."""

import hashlib
import random
from collections import defaultdict

import pytest

from rxcollate.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, digest string, depth int, start string, salt int"


def expected(rows, more=()):
    convs = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members = defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    return sorted(
        (own[0], len(node), members[node[:-1]][0] if node else -1, len(own), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in own if len(convs[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items())


def result(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def rows():
    """Chat turns made up for the test: few different texts, so that many beginnings are shared."""
    rng = random.Random(5)
    out = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 4, 5, 8, 9, 13])):
            out.append((conv, turn, "user" if turn % 2 else None, rng.choice(["a b", "a b", "a b", "c", "", None])))
    out += [(c, t, "user", f"w {t}") for c in (200, 201, 202) for t in range(90)]  # long, equal conversations
    out += [(202, 90, "user", "x " * 50_000), (300, None, "user", "first"), (300, 0, "user", "next"), (301, 1, "user", "first")]
    out += [(302, 1, "b", "tie"), (302, 1, "a", "tie"), (302, 1, "a", "tie"), (None, 1, "a", "no id")]
    return out


@pytest.mark.parametrize("block_turns", [1, 4, 5])
def test_trie_equals_brute_force(spark, rows, block_turns):
    turns = spark.createDataFrame([(*r, "d", 1, "s", 2) for r in rows], SCHEMA).repartition(3)
    more = spark.createDataFrame([(-5,), (7,), (400,), (400,), (None,)], "conv_id long")
    got = conversation_trie.conversation_trie(turns, more, block_turns)
    assert result(got) == expected(rows, [-5, 7, 400])


def test_common_ids_are_hashed_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE", 7)
    rows = [(c, 0, "user", "same") for c in range(120)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert result(conversation_trie.conversation_trie(turns)) == expected(rows)


def test_union_of_equally_keyed_parts_stays_whole(spark, rows):
    turns = spark.createDataFrame([r for r in rows if r[0] is not None], "conv_id long, turn long, role string, text string")
    keyed = turns.repartition(8, "conv_id")
    parts = keyed.where("turn < 2").repartition("conv_id").union(keyed.where("turn >= 2 OR turn IS NULL").repartition("conv_id"))
    assert result(conversation_trie.conversation_trie(parts)) == result(conversation_trie.conversation_trie(turns))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.conversation_trie(none).count() == 0
    only_named = conversation_trie.conversation_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert result(only_named) == expected([], [2, 4])
