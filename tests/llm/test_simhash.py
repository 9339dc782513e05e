"""SimHash fingerprints and components on small built tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewlake.llm import simhash


def plain_fingerprint(text):
    """By counting every bit of every hash."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes):
    """By comparing all pairs: the smallest id that each id's links reach."""
    least = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i, a in codes.items():
            for j, b in codes.items():
                if least[j] < least[i] and (a ^ b).bit_count() <= 2:
                    least[i], changed = least[j], True
    return least


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    texts = {}
    for _ in range(30):
        words = [f"v{rng.randint(0, 900)}" for _ in range(rng.choice([1, 2, 3, 60, 400]))]
        for _ in range(rng.choice([1, 2, 6])):
            changed = list(words)
            changed[rng.randrange(len(words))] = rng.choice(["changed", words[0].upper()])
            texts[len(texts)] = rng.choice([" ", "\n", "\t "]).join(changed)
    texts |= {500: None, 501: "", 502: " \n\x0b ", 503: "É a b c d", 504: "long " * 50_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, code string")
    found = {r.doc_id: r for r in simhash.simhash_components(docs).collect()}
    codes = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{c:016x}" for i, c in codes.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_components(codes)
    assert len({r.component_id for r in found.values()}) < len(texts) - 20


@pytest.mark.parametrize("limit", [2, 40, 2048])
def test_groups_of_any_size_lose_no_link(spark, limit):
    """A dense cloud of codes around one, and codes far apart; the limit decides how often bits are cut again."""
    rng = np.random.default_rng(7)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for _ in range(400)], np.uint64)
    codes = np.unique(np.concatenate([np.uint64(0xF0F0_1234_5678_9ABC) ^ flips, rng.integers(0, 1 << 63, 200, np.uint64)]))
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    links = {(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.link_codes(table, group_codes=limit).collect()}
    root = {int(c): int(c) for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    def classes(pairs):
        root.update({c: c for c in root})
        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {c: find(c) for c in root}

    all_pairs = [(int(a), int(b)) for a in codes for b in codes if a < b and int(a ^ b).bit_count() <= 2]
    assert classes(links) == classes(all_pairs) and len(all_pairs) > 300


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "A b c"), (3, "d e f g")], "doc_id long, text string")
    found = simhash.simhash_components(docs)
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [(0, 7), (3, 3), (7, 7), (7, 7)]
    assert simhash.simhash_components(docs.where(F.lit(False))).count() == 0
