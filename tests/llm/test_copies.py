"""Exact copies, near copies, shards and mixes on small built tables."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import exact_dedup, mixing, near_dedup, sharding

DOCS = "doc_id long, text string, source string, digest string"


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies in other case, nulls everywhere, a repeated row, a clashing column name."""
    return spark.createDataFrame([
        (1, "A b", "x", "1"), (2, "a B", "x", "2"), (3, None, None, "3"), (4, "", "y", "4"), (5, "É", "y", "5"),
        (6, "é", None, "6"), (None, "a b", "x", None), (7, "w " * 9000, "y", "7"), (8, "one", "z", "8"), (8, "one", "z", "8")], DOCS)


def test_exact_copies_keep_the_largest_id(odd_docs):
    found = rows_of(exact_dedup.find_copies(odd_docs), "doc_id", "keep_id", "group_size", "kept")
    assert found == sorted([(1, 2, 3, False), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 1, True),
                            (None, 2, 3, False), (7, 7, 1, True), (8, 8, 2, True), (8, 8, 2, True)], key=str)


def test_texts_that_share_a_digest_stay_apart(odd_docs):
    good = exact_dedup.find_copies(odd_docs).drop("digest")
    weak = exact_dedup.find_copies(odd_docs, digest=lambda body: F.substring(body, 1, 1)).drop("digest")
    assert good.exceptAll(weak).isEmpty() and weak.count() == good.count()


def test_dropping_copies_leaves_each_text_once_with_all_columns(odd_docs):
    left = exact_dedup.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert rows_of(left, "doc_id") == [(2,), (4,), (5,), (6,), (7,), (8,)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    for result in (exact_dedup.find_copies(empty), exact_dedup.drop_copies(empty), near_dedup.near_copies(empty),
                   sharding.assign_shards(empty), mixing.measure_takes(empty), mixing.mix_documents(empty)):
        assert result.count() == 0


def test_adding_a_shard_moves_rows_only_into_it(spark):
    ids = spark.range(20_000).select("id", *[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 16, 17, 60, 61)])
    assert ids.where("s1 <> 0 OR (s17 <> s16 AND s17 <> 16) OR (s61 <> s60 AND s61 <> 60)").count() == 0
    sizes = [n for _, n in ids.groupBy("s16").count().collect()]
    assert len(sizes) == 16 and min(sizes) > 1050 and max(sizes) < 1450
    assert 1000 < ids.where("s17 = 16").count() < 1400


def test_slots_have_no_gaps(odd_docs):
    slots = {}
    for row in sharding.assign_shards(odd_docs, 2).collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 10


def test_targets_share_the_excess_of_full_sources(spark):
    # Weights 1, 2, 3, 1. The second and third source are full at 3 times their size; the others share the rest evenly.
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), (None, 580)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 770.0, "b": 30.0, "c": 30.0, None: 770.0}


def test_takes_meet_the_targets_and_reruns_agree(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame(
        [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(800)],
        "doc_id long, text string, source string")
    takes = mixing.measure_takes(docs)
    for row in takes.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(row.target - row.taken) <= 1
    assert takes.where("taken > 3 * size").isEmpty()
    assert rows_of(takes, "doc_id", "taken") == rows_of(mixing.measure_takes(docs), "doc_id", "taken")
    mixed = Counter(r.doc_id for r in mixing.mix_documents(docs).collect())
    assert max(mixed.values()) <= 3
    for row in takes.groupBy("source").agg(F.first("target").alias("target"), F.collect_list(F.struct("doc_id", "size")).alias("docs")).collect():
        assert abs(row.target - sum(d["size"] * mixed[d.doc_id] for d in row.docs)) <= 30


def similar_classes(texts):
    """By comparing all pairs."""
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {()}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in texts:
        for j in texts:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i in texts}


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    text_of = lambda n: [f"v{rng.randint(0, 5000)}" for _ in range(n)]
    texts = {}
    for group in range(40):
        words = text_of(rng.choice([3, 5, 30, 120]))
        for _ in range(rng.choice([1, 1, 2, 5, 40 if group == 7 else 1])):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = "changed"
            texts[len(texts)] = " ".join(changed)
    texts |= {1000: None, 1001: "", 1002: "  \n", 1003: "Same Words here", 1004: "same words HERE"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    expected = similar_classes(texts)
    # Texts of nothing but blanks have no shingles and are alike only if identical.
    assert found.pop(1002) == 1002 and expected.pop(1002) == 1000
    assert found == expected
    assert near_dedup.drop_near_copies(docs).count() == len(set(expected.values())) + 1


def test_near_copies_are_found_among_many_texts_with_a_common_passage(spark):
    """500 texts share half their words; every tenth has one near copy."""
    rng = random.Random(11)
    passage, texts = [f"p{i}" for i in range(110)], {}
    for i in range(500):
        own = [f"t{i}w{k}" for k in range(50)]
        texts[i] = " ".join(passage + own)
        if i % 10 == 0:
            own[rng.randrange(5, 45)] = own[rng.randrange(5, 45)] = "changed"
            texts[1000 + i] = " ".join(passage + own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    assert found == {i: i % 1000 for i in texts}


def test_near_copies_are_found_in_a_family_of_rather_similar_texts(spark, monkeypatch):
    """900 texts share a passage of 300 words and are 75% alike; 200 of them have one near copy each, 82% alike."""
    rng = random.Random(19)
    passage, texts = [f"p{i}" for i in range(300)], {}
    for i in range(900):
        own = [f"t{i}w{k}" for k in range(46)]
        texts[i] = " ".join(passage + own)
        if i < 200:
            own[14:] = [f"c{i}w{k}" for k in range(32)]
            texts[1000 + i] = " ".join(passage + own)
    compared = []
    similar = near_dedup._similar
    monkeypatch.setattr(near_dedup, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    docs = spark.createDataFrame(rng.sample(list(texts.items()), len(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    assert found == {i: i % 1000 for i in texts}
    # Of more than 600,000 pairs, only a few are compared in full: near copies and neighbours.
    assert compared[1] <= 400


@pytest.mark.parametrize("size", [1, 4, 9, 90, 900])
def test_similar_texts_meet_by_the_few_shingles_that_leave_them(size):
    """200 pairs of texts that share 80% of their shingles; how common a slot is said to be is made up at random."""
    rng, own = np.random.default_rng(size), size // 9
    powers = rng.integers(1, 9, near_dedup.SLOTS).astype(np.uint8)
    numbers = rng.integers(-(1 << 63), 1 << 63, (200, size + own))
    (a, text_a, indexed), (b, text_b, _) = (
        near_dedup.first_shingles(part.ravel(), np.full(200, size), powers, 0.8) for part in (numbers[:, :size], numbers[:, own:]))
    met = set(zip(text_a[indexed], a[indexed], strict=True)) & set(zip(text_b, b, strict=True))
    assert {text for text, _ in met} == set(range(200))
    assert len(a) <= 200 * (0.2 * size + 1)


def test_full_texts_are_only_compared_if_they_may_be_similar(spark, monkeypatch):
    """300 texts share a passage of 150 words and nothing else; one has a near copy."""
    passage = [f"p{i}" for i in range(150)]
    texts = {i: " ".join(passage + [f"t{i}w{k}" for k in range(80)]) for i in range(300)}
    texts[1000] = texts[0] + " more"
    compared = []
    similar = near_dedup._similar
    monkeypatch.setattr(near_dedup, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    assert found == {i: i % 1000 for i in texts}
    assert sum(compared) <= 2


@pytest.mark.parametrize("size", [1, 9, 90, 900, 9000])
def test_parities_never_differ_in_more_bits_than_texts_in_shingles(size):
    """Texts that share none, half or nearly all of their shingles."""
    numbers = np.random.default_rng(size).integers(0, 1 << 63, (60, 2 * size), np.uint64)
    text = np.repeat(np.arange(60), size)
    for own in {0, 1, size // 2, size}:
        a, b = (near_dedup.shingle_parities(part.ravel(), text, 60) for part in (numbers[:, :size], numbers[:, own : own + size]))
        bits = np.bitwise_count((a ^ b).view(np.uint64)).sum(axis=1)
        assert (bits <= 2 * own).all() and (bits % 2 == 0).all()
        assert own > 90 or bits.mean() >= 1.6 * own


@pytest.mark.parametrize("size", [1, 9, 90, 900, 9000])
def test_sketches_tell_similar_texts_from_others(size):
    """400 pairs of texts; the two share 80% of their shingles, or 60%."""
    share = {}
    for shared in (0.8, 0.6):
        own = round(size * (1 - shared) / 2)
        numbers = np.random.default_rng(size).integers(0, 1 << 63, (400, size + own), np.uint64)
        text = np.repeat(np.arange(400), size)
        a, b = (near_dedup.sketch_texts(part.ravel(), text, 400) for part in (numbers[:, :size], numbers[:, own:]))
        real = (size - own) / (size + own)
        share[shared] = near_dedup.look_similar(a, b, 0.8).mean() if real >= 0.8 or shared < 0.8 else 1
    assert share[0.8] == 1
    assert size < 90 or share[0.6] < 0.01


@pytest.mark.parametrize("size", [18, 45, 90])
def test_similar_short_texts_are_found_side_by_side(size):
    """400 pairs of texts that share 80% of their shingles."""
    own = size // 9
    numbers = np.random.default_rng(size).integers(0, 1 << 63, (400, size + own), np.uint64)
    text = np.repeat(np.arange(400), size)
    a, b = (near_dedup.sketch_texts(part.ravel(), text, 400) for part in (numbers[:, :size], numbers[:, own:]))
    sketches = [row.tobytes() for pair in zip(a, b, strict=True) for row in pair]
    a, b = (near_dedup.count_parities(part.ravel(), text, 400) for part in (numbers[:, :size], numbers[:, own:]))
    parities = [row.tobytes() for pair in zip(a, b, strict=True) for row in pair]
    nodes = pa.array([i.to_bytes(16, "big") for i in range(800)], pa.binary())
    batch = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(800) // 2), nodes, nodes, pa.array(sketches, pa.binary()), pa.array(parities, pa.binary())],
        ["key", "node", "root", "sketch", "parities"])
    assert sum(map(len, near_dedup._look_back(iter([batch]), 0.8))) == 400


def test_chains_of_links_become_one_class(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 102), (101, 102)], "a long, b long")
    roots = {r.node: r.root for r in near_dedup.connect(links).collect()}
    assert roots == {i: 0 for i in range(1, 51)} | {101: 100, 102: 100}
