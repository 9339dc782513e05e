"""The prefix trie of rebuilt conversations on small built tables. All chat turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from reviewlake.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, bytes string"


def plain_trie(rows):
    """By rebuilding every conversation."""
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = crc32(str(c).encode()) % 9
        rebuilt = tuple(turns.get(c - c % 5, [])[:h] + turns[c][h:])
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
        ends[rebuilt].append(str(c))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), *below[n],
                   sha256(",".join(ends[n]).encode()).hexdigest()) for n in members)


def found_trie(spark, rows, **options):
    nodes = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), **options).collect()
    return sorted(tuple(-1 if v is None else v for v in node) for node in nodes)


def built_rows(seed, convs=90, longest=12):
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(3 * convs), convs):
        for turn in range(rng.choice([1, 2, 9, longest])):
            # The first turns are alike in most conversations.
            text = rng.choice(["Hello", "Hé"]) if rng.random() < 0.2 else f"turn {turn}"
            rows.append((c, turn, rng.choice(["user", "user", "user", None]), rng.choice([text, text, text, None, ""]), "x"))
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_those_of_rebuilt_conversations(spark, seed):
    rows = built_rows(seed)
    assert found_trie(spark, rows, id_range=3) == plain_trie(rows)


def test_a_long_conversation_may_lie_in_many_partitions(spark):
    rows = built_rows(3, 8) + [(c, turn, "user", f"long {turn % 7}", "x") for c in (500, 502) for turn in range(700)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = trie._stored_turns(spark.createDataFrame(rows, SCHEMA))
        assert turns.where("conv_id = 500").selectExpr("shiftright(seq, 33) AS part").distinct().count() > 1
        assert found_trie(spark, rows) == plain_trie(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_equal_fingerprints_of_different_turns_start_a_new_attempt(spark, monkeypatch):
    plain = trie._Polynomials

    def weak_at_first(attempt):
        algebra = plain(attempt)
        if attempt == 0:
            # With the number 1, a conversation's fingerprint doesn't depend on the order of its turns.
            algebra.bases = [1] * trie.LANES
        return algebra

    monkeypatch.setattr(trie, "_Polynomials", weak_at_first)
    rows = [(c, turn, "user", text, "x") for c, texts in ((10, "abcdefghij"), (15, "bacdefghij")) for turn, text in enumerate(texts)]
    assert found_trie(spark, rows) == plain_trie(rows)


def test_odd_rows(spark):
    rows = [(5, None, None, None, None), (5, None, None, None, None), (5, 1, "a", "b" * 100_000, None), (6, 1, "ab", "", None), (6, 2, "a", "b", None),
            (11, 0, "user", "no base", None)]
    assert found_trie(spark, rows + [(None, 1, "user", "lost", None)]) == plain_trie(rows)
    assert found_trie(spark, rows[-1:]) == plain_trie(rows[-1:])
    assert found_trie(spark, []) == []
