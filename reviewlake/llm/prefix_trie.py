"""The prefix trie of conversations that share their beginnings.

A conversation is rebuilt from the first turns of its group's base conversation and
from its own later turns. Its beginnings are the trie's nodes, so the trie shows
what a cache of common prompts would save.

No text is rebuilt. A sequence of turns has a fingerprint, a polynomial in its
turns' hashes, and fingerprints form a monoid: those of two sequences and the first
one's length give that of both in a row. So running fingerprints of the original
turns are enough. That of a rebuilt beginning is put together from the base's head and the
conversation's suffix, and a long conversation may lie in several partitions whose
parts are put together in the same way.

Equal fingerprints are verified: all members of a node must refer to the same last
turn and the same parent. By induction from the root they then share all turns. If
a check fails, everything is computed anew with other polynomials.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.joins import sized
from reviewlake.session import reliable_checkpoint

#: A base conversation comes first in each group of so many ids, and lends fewer turns than HEADS.
GROUP, HEADS = 5, 9
#: Fingerprints are numbers below this prime, one for each of LANES polynomials.
PRIME, LANES = 2**31 - 1, 4
#: Ids in a range that are joined to text together.
ID_RANGE = 1 << 14
#: Conversations of up to 2 ** 36 turns: six digits to the base of 64.
_DIGIT_BITS, _DIGITS = 6, 6

NODE = ["depth", "x", "y"]


class _Polynomials:
    """Arithmetic on columns with the powers of LANES numbers, which differ for each ``attempt``."""

    def __init__(self, attempt: int):
        seeds = [hashlib.sha256(f"{attempt}:{lane}".encode()).digest() for lane in range(LANES)]
        self.bases = [int.from_bytes(s[:8], "big") % (PRIME - 2) + 2 for s in seeds]

    def _table(self, lane: int, step: int, size: int) -> Column:
        return F.expr("array(" + ",".join(f"{pow(self.bases[lane], step * i, PRIME)}L" for i in range(size)) + ")")

    def power(self, lane: int, n: Column) -> Column:
        """The lane's number to the power of ``n``."""
        out = None
        for digit in range(_DIGITS):
            place = F.shiftright(n, digit * _DIGIT_BITS).bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1))
            factor = F.get(self._table(lane, 1 << digit * _DIGIT_BITS, 1 << _DIGIT_BITS), place.cast("int"))
            out = factor if out is None else (out * factor) % PRIME
        return out

    def shift_back(self, lane: int, n: Column) -> Column:
        """The inverse power for ``n`` from 0 to HEADS - 1."""
        return F.get(self._table(lane, -1, HEADS), n.cast("int"))


def _turn_hash(lane: int) -> Column:
    """30 of the 120 bits that name a turn's content."""
    return F.shiftright(F.col("content_a" if lane < 2 else "content_b"), 30 * (lane % 2)).bitwiseAND(F.lit((1 << 30) - 1))


def _stored_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, ``seq`` in the order of conversations and turns, a digest of role and text in two
    numbers, and the text's bytes."""
    texts = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    number = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    return reliable_checkpoint(
        texts.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text").select(
            "conv_id", F.monotonically_increasing_id().alias("seq"), number(1).alias("content_a"), number(16).alias("content_b"),
            F.octet_length("text").cast("long").alias("bytes")))


def _running_fingerprints(turns: DataFrame, algebra: _Polynomials) -> DataFrame:
    """Each turn with its position from 1 and, for the turns up to it, the
    fingerprint p0, p1, ... and the bytes so far."""
    lanes = range(LANES)
    # The leading bits of seq tell the partition. Its part of a conversation is a run.
    rows = turns.withColumn("part", F.shiftright("seq", 33))
    inside = Window.partitionBy("conv_id", "part").orderBy("seq")
    rows = rows.withColumn("n", F.row_number().over(inside).cast("long"))
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"p{i}": F.sum((_turn_hash(i) * algebra.power(i, F.col("n") - 1)) % PRIME).over(upto) % PRIME for i in lanes}
                            | {"so_far": F.sum("bytes").over(upto)})
    runs = rows.groupBy("conv_id", "part").agg(F.max("n").alias("run"), F.max("so_far").alias("run_bytes"),
                                               *[F.max_by(f"p{i}", "n").alias(f"r{i}") for i in lanes])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("start", F.sum("run").over(earlier)).withColumns(
        {f"r{i}": F.sum((F.col(f"r{i}") * algebra.power(i, F.coalesce("start", F.lit(0)))) % PRIME).over(earlier) % PRIME for i in lanes}
        | {"before": F.sum("run_bytes").over(earlier)}).where("start IS NOT NULL").drop("run", "run_bytes")
    whole = rows.join(sized(starts), ["conv_id", "part"], "left")
    joined = lambda i: F.when(F.col("start").isNull(), F.col(f"p{i}")).otherwise(
        (F.col(f"r{i}") + F.col(f"p{i}") * algebra.power(i, F.col("start"))) % PRIME)
    return reliable_checkpoint(whole.select(
        "conv_id", (F.coalesce("start", F.lit(0)) + F.col("n")).alias("position"), "content_a", "content_b", "bytes",
        (F.coalesce("before", F.lit(0)) + F.col("so_far")).alias("so_far"), *[joined(i).alias(f"p{i}") for i in lanes]))


def _plans(own: DataFrame, algebra: _Polynomials) -> DataFrame:
    """How each conversation is rebuilt: ``head`` turns of its own give way to ``taken``
    turns of ``base``; d0, d1, ... and ``more`` turn its own fingerprints and bytes into the rebuilt ones."""
    lengths = own.groupBy("conv_id").agg(F.max("position").alias("length"))
    convs = lengths.select("conv_id", "length", F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(HEADS)).alias("head"),
                           (F.col("conv_id") - F.pmod("conv_id", F.lit(GROUP))).alias("base"))
    convs = convs.join(lengths.select(F.col("conv_id").alias("base"), F.col("length").alias("base_length")), "base", "left")
    convs = convs.withColumn("taken", F.least("head", F.coalesce("base_length", F.lit(0))))
    first = own.where(F.col("position") < HEADS)
    side = lambda conv, place, mark: first.select(
        F.col("conv_id").alias(conv), F.col("position").alias(place), F.col("so_far").alias(f"{mark}_bytes"),
        *[F.col(f"p{i}").alias(f"{mark}{i}") for i in range(LANES)])
    both = convs.join(side("base", "taken", "b"), ["base", "taken"], "left").join(side("conv_id", "head", "o"), ["conv_id", "head"], "left")
    zero = lambda name: F.coalesce(name, F.lit(0))
    back = F.col("head") - F.col("taken")
    return reliable_checkpoint(both.select(
        "conv_id", "base", "head", "taken", (F.col("taken") + F.greatest(F.col("length") - F.col("head"), F.lit(0))).alias("rebuilt"),
        (zero("b_bytes") - zero("o_bytes")).alias("more"),
        *[F.pmod(zero(f"b{i}") - (zero(f"o{i}") * algebra.shift_back(i, back)) % PRIME, F.lit(PRIME)).alias(f"d{i}") for i in range(LANES)]))


def _members(turns: DataFrame, algebra: _Polynomials) -> DataFrame:
    """One row for each conversation and beginning of it, the empty one included: the node and its
    parent by fingerprint, the last turn's content and bytes, the bytes so far, and whether the conversation ends there."""
    lanes = range(LANES)
    own = _running_fingerprints(turns, algebra)
    plans = _plans(own, algebra)
    last = ["content_a", "content_b", "bytes"]
    heads = own.where(F.col("position") < HEADS).withColumnRenamed("conv_id", "base").join(
        plans.where("taken > 0").select("conv_id", "base", "taken", "rebuilt"), "base").where("position <= taken").select(
        "conv_id", F.col("position").alias("depth"), "rebuilt", *last, "so_far", *[f"p{i}" for i in lanes])
    back = F.col("head") - F.col("taken")
    tails = own.join(plans.drop("base"), "conv_id").where("position > head").select(
        "conv_id", (F.col("position") - back).alias("depth"), "rebuilt", *last, (F.col("so_far") + F.col("more")).alias("so_far"),
        *[(((F.col(f"p{i}") * algebra.shift_back(i, back)) % PRIME + F.col(f"d{i}")) % PRIME).alias(f"p{i}") for i in lanes])
    rows = heads.unionByName(tails).withColumns({f"q{i}": F.pmod(
        F.col(f"p{i}") - (_turn_hash(i) * algebra.power(i, F.col("depth") - 1)) % PRIME, F.lit(PRIME)) for i in lanes})
    pack = lambda kind, i: (F.shiftleft(F.col(f"{kind}{i}"), 31) + F.col(f"{kind}{i + 1}"))
    zero = F.lit(0).cast("long")
    roots = plans.select("conv_id", *[zero.alias(c) for c in ("depth", "x", "y", "parent_x", "parent_y", *last, "so_far")],
                         (F.col("rebuilt") == 0).alias("ends"))
    return reliable_checkpoint(rows.select(
        "conv_id", "depth", pack("p", 0).alias("x"), pack("p", 2).alias("y"), pack("q", 0).alias("parent_x"), pack("q", 2).alias("parent_y"),
        *last, "so_far", (F.col("depth") == F.col("rebuilt")).alias("ends")).unionByName(roots))


def _hash_endings(members: DataFrame, id_range: int) -> DataFrame:
    """NODE and the SHA-256 of the ids that end there, ascending and separated by commas.

    Ids become text one range at a time, so a node in which any number of
    conversations end needs the memory of one range.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
            yield _as_batch(done)
        if node:
            yield _as_batch([(*node, digest.hexdigest())])

    ranges = members.where("ends").groupBy(*NODE, F.floor(F.col("conv_id") / id_range).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(
        work, "depth long, x long, y long, ends_sha256 string")


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], [*NODE, "ends_sha256"])


def _verified_members(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members, and for each node its smallest one, their number and whether all end there."""
    reference = ["content_a", "content_b", "parent_x", "parent_y"]
    for attempt in count():
        members = _members(turns, _Polynomials(attempt))
        nodes = reliable_checkpoint(members.groupBy(*NODE).agg(
            F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.min("ends").alias("childless"),
            *[F.min(c).alias(c) for c in reference], *[F.max(c).alias(f"{c}_max") for c in reference]))
        if nodes.where(" OR ".join(f"{c} <> {c}_max" for c in reference)).isEmpty():
            return members, nodes.select(*NODE, "owner", "n_convs", "childless", "parent_x", "parent_y")


def prefix_trie(conversations: DataFrame, id_range: int = ID_RANGE) -> DataFrame:
    """One row per node: conv_id (its smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens and ends_sha256.

    Conversation c takes its first h turns from conversation c - c % 5, all if that has fewer and
    none if it doesn't exist, with h = crc32(c) % 9, and goes on with its own turns after the first h.
    ``saved_tokens`` are the bytes of last turns that members beyond the first repeat, in the whole
    subtree.

    Turns are ordered by number, null first, and equal numbers by role and text; null roles and texts
    count as empty. Rows without a conv_id take no part. An empty table has no nodes.
    """
    members, nodes = _verified_members(_stored_turns(conversations))
    # A node's smallest member owns it. If a conversation doesn't own a node, it owns none above it
    # either, so what it repeats below any node is a difference of two of its byte sums.
    shared = nodes.where("n_convs > 1").select(*NODE, "owner", "childless")
    seen = members.join(sized(shared), NODE, "left").select(
        *NODE, "conv_id", "bytes", "so_far", (F.coalesce("owner", "conv_id") != F.col("conv_id")).alias("repeats"),
        (F.col("ends") & F.coalesce("childless", F.lit(True))).alias("leaf"))
    convs = seen.groupBy("conv_id").agg(F.max(F.when(F.col("repeats"), F.col("so_far"))).alias("repeated"),
                                        F.max(F.col("leaf") & ~F.col("repeats")).cast("long").alias("leaves"))
    below = seen.join(convs, "conv_id").groupBy(*NODE).agg(
        F.sum("leaves").alias("n_leaves"),
        F.sum(F.when(F.col("repeats"), F.col("repeated") - F.col("so_far") + F.col("bytes")).otherwise(0)).alias("saved_tokens"))
    up = [(F.col("depth") - 1).alias("depth"), F.col("parent_x").alias("x"), F.col("parent_y").alias("y")]
    children = nodes.where("depth > 0").select(*up).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"),
                           F.col("owner").alias("parent_conv_id"))
    nothing = hashlib.sha256(b"").hexdigest()
    return (nodes.join(below, NODE).join(children, NODE, "left").join(_hash_endings(members, id_range), NODE, "left")
            .join(parents, ["depth", "parent_x", "parent_y"], "left")
            .select(F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))


def run_prefix_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations' beginnings."""
    return prefix_trie(spark.read.parquet(f"{data_dir}/conversations.parquet"))
