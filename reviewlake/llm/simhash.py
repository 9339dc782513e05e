"""Near-duplicate documents by SimHash.

A text's fingerprint is the majority vote of its shingles' hashes, bit by bit, so
similar texts differ in few bits. Fingerprints that differ in at most BUDGET bits
are linked, and what links connect is one component.

The links come from a join of the binary trie of all fingerprints with itself.
Pairs of nodes are followed down together, from the first bit to the last; a pair
collects the bits in which it differs and is given up when they exceed the budget.
To spread the work, the bits are cut into one part more than the budget: two
linked fingerprints agree on at least one part, so only subtries with a common
part are joined. Where too many fingerprints share a part, the bits that are left
are cut again in the same way, which loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.joins import sized
from reviewlake.llm.near_dedup import connect
from reviewlake.llm.text import read_documents
from reviewlake.session import reliable_checkpoint

#: Words in a shingle, the seed of its hash, and how many bits of linked fingerprints may differ.
SHINGLE_WORDS, SEED, BUDGET = 3, 42, 2
#: Words of a text that are hashed together.
RUN_WORDS = 20_000
#: Fingerprints that are joined in one task without cutting their bits again.
GROUP_CODES = 2048
#: Groups with so few free bits hold few fingerprints and are never cut again.
LAST_BITS = 13


def _count_bits(text: bytes, words: int) -> tuple[np.ndarray, int]:
    """In how many shingle hashes each of the 64 bits is set, and the number of shingles."""
    from xxhash import xxh64_intdigest

    ones, total, found, rest = np.zeros(64, np.int64), 0, [], text.lower()
    while rest:
        new = rest.split(None, RUN_WORDS)
        rest = new.pop() if len(new) > RUN_WORDS else b""
        found = found[max(len(found) - words + 1, 0) :] + new
        shingles = zip(*(found[i:] for i in range(words)))
        if len(found) < words:
            # A text without a whole shingle is one.
            shingles = [found] if found and not (rest or total) else []
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return ones, total


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as a signed number; 0 without words.
    Letters A-Z count as lower case; a text with fewer words is one shingle."""
    ones, total = _count_bits(text.encode("utf-8", "surrogatepass"), words)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def close_pairs(codes: np.ndarray, starts: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of codes of one group that differ in at most ``budget`` bits.

    ``codes`` are unsigned, distinct within a group and sorted there; ``starts``
    holds the start of each group and the end of the last. A trie node is a range of
    codes that agree on the bits so far.
    """
    a_start, a_end = starts[:-1], starts[1:]
    b_start, b_end, differ = a_start, a_end, np.zeros(len(a_start), np.int8)
    for bit in range(63, -1, -1):
        ones = np.append(0, np.cumsum((codes >> np.uint64(bit)) & np.uint64(1))).astype(np.int64)
        a_mid = a_end - (ones[a_end] - ones[a_start])
        b_mid = b_end - (ones[b_end] - ones[b_start])
        twin = a_start == b_start
        low, high = (a_start, a_mid), (a_mid, a_end)
        other_low, other_high = (b_start, b_mid), (b_mid, b_end)
        pairs = [(low, other_low, 0, None), (high, other_high, 0, None), (low, other_high, 1, None), (high, other_low, 1, ~twin)]
        kept = []
        for (s, e), (t, f), more, only in pairs:
            alive = (s < e) & (t < f) & (differ + more <= budget) & ~((s == t) & (e - s == 1))
            alive = np.flatnonzero(alive if only is None else alive & only)
            kept.append((s[alive], e[alive], t[alive], f[alive], differ[alive] + np.int8(more)))
        a_start, a_end, b_start, b_end, differ = map(np.concatenate, zip(*kept, strict=True))
    return a_start, b_start


def _hang_together(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the smallest one that the pairs connect it with."""
    least = np.arange(size)
    while True:
        both = np.minimum(least[a], least[b])
        if (both == least[a]).all() and (both == least[b]).all():
            return least
        np.minimum.at(least, a, both)
        np.minimum.at(least, b, both)
        least = least[least]


def _join_groups(batches: Iterator[pa.RecordBatch], budget: int) -> Iterator[pa.RecordBatch]:
    """Links within the groups of rows that come sorted by mask and part; each
    linked code is named once, with the least code of its group that it hangs on."""
    def links(rows: np.ndarray) -> pa.RecordBatch:
        codes = rows[2].view(np.uint64)
        order = np.lexsort((codes, rows[1], rows[0]))
        group, codes = rows[:2, order], codes[order]
        edges = np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0))
        least = _hang_together(len(codes), *close_pairs(codes, np.append(np.flatnonzero(edges), len(codes)), budget))
        linked = np.flatnonzero(least < np.arange(len(codes)))
        return pa.RecordBatch.from_arrays([pa.array(codes[i].view(np.int64)) for i in (linked, least[linked])], ["a", "b"])

    waiting = np.empty((3, 0), np.int64)
    for batch in batches:
        waiting = np.concatenate([waiting, np.array([batch[c].to_numpy() for c in ("mask", "part", "code")], np.int64)], axis=1)
        while waiting.shape[1] > 2 * GROUP_CODES:
            # Cut where a group ends, as the last one may go on.
            ends = np.flatnonzero((waiting[:2, 1:] != waiting[:2, :-1]).any(axis=0)) + 1
            if not len(ends):
                break
            end = ends[max(np.searchsorted(ends, 2 * GROUP_CODES, "right") - 1, 0)]
            yield links(waiting[:, :end])
            waiting = waiting[:, end:]
    if waiting.shape[1]:
        yield links(waiting)


def _cut(mask: int, parts: int) -> list[int]:
    """``mask`` with a part of the bits that it lacks, for each of ``parts`` parts."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    edges = [round(len(free) * i / parts) for i in range(parts + 1)]
    masks = [mask | sum(1 << bit for bit in free[s:e]) for s, e in zip(edges[:-1], edges[1:], strict=True)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_codes(codes: DataFrame, budget: int = BUDGET, group_codes: int = GROUP_CODES) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``code`` values that differ in
    at most ``budget`` bits; pairs that hang together anyway may be left out."""
    waiting, masks, found = codes.select("code", F.lit(0).cast("long").alias("mask")), [0], None
    while masks:
        finer = {mask: _cut(mask & (1 << 64) - 1, budget + 1) for mask in masks}
        choice = F.create_map(*chain.from_iterable(
            (F.lit(m).cast("long"), F.array(*[F.lit(n).cast("long") for n in f])) for m, f in finer.items()))
        rows = (waiting.select("code", F.explode(choice[F.col("mask")]).alias("mask"))
                .select("code", "mask", F.col("code").bitwiseAND(F.col("mask")).alias("part")))
        masks = [m for f in finer.values() for m in f if 64 - (m & (1 << 64) - 1).bit_count() > LAST_BITS]
        large = sized(rows.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_codes)
                      .where(F.col("mask").isin(masks)).select("mask", "part"))
        links = (rows.join(large, ["mask", "part"], "left_anti").repartition("mask", "part")
                 .sortWithinPartitions("mask", "part").mapInArrow(lambda batches: _join_groups(batches, budget), "a long, b long"))
        found = links if found is None else found.unionByName(links)
        if large.isEmpty():
            return found
        waiting = reliable_checkpoint(rows.join(large, ["mask", "part"], "left_semi").select("code", "mask"))
    return found


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest id that links reach from it.

    Null texts count as empty; texts without words have the fingerprint 0, which
    is linked like any other. Repeated rows are answered each. Rows without an id
    count for links, but name no component unless it has no ids at all.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "code"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = reliable_checkpoint(texts.mapInArrow(work, f"doc_id {id_type}, code long"))
    codes = reliable_checkpoint(signed.groupBy("code").agg(F.min("doc_id").alias("least_id")))
    roots = connect(link_codes(codes)).withColumnRenamed("node", "code")
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return (signed.join(rooted.join(named, "root").select("code", "component_id"), "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"))


def run_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and component of near duplicates."""
    return simhash_components(read_documents(spark, data_dir))
