"""Near-duplicate documents by weighted MinHash.

A text is a set of word shingles. Each shingle's random arrivals, quicker the
greater its weight, fall on the registers of a signature; a register keeps the
shingle that arrived first. Two texts agree on a register with the probability
of their Jaccard similarity. Texts that agree on a band of registers are
candidates; their similarity is then computed from the full texts. Linked texts
form a class.

Many texts may share a band, as copies of one text do or texts with a common
passage. There each text is first compared with a few others, which joins most
copies. What is left are pairs of texts of different classes. In groups of up to
WHOLE_GROUP members, all of them are compared by their sketches, and those
that look similar enough by their full texts. A sketch deals the shingles to bins and
keeps a byte of one shingle of each bin, so that of a short text holds nearly all.

The texts of larger groups are joined by their rarest shingles. Two similar texts
differ in so few shingles that they must share one of them, while texts that only have
a common passage are each others' strangers there. No pair is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.arrays import Hasher, hash_words, join_ranges, scramble, slices, text_slices
from reviewlake.llm.joins import sized
from reviewlake.llm.text import read_documents
from reviewlake.session import reliable_checkpoint

#: Words in a shingle, and the similarity from which texts are near duplicates.
SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Bands of a signature and registers in a band: texts at the least similarity
#: meet in some band but for about three in a million cases.
BANDS, BAND_REGISTERS = 24, 4
#: Members of a band's group that are put in order together.
BLOCK_MEMBERS = 1000
#: A group is small if each member is compared with all others at once.
SMALL_GROUP = 4
#: Up to so many members are all compared with each other by their sketches.
WHOLE_GROUP = 64
#: Bins of a sketch.
SKETCH_BINS = 512
#: 64-bit parts of the parities by which texts of crowded groups are told apart.
PARITY_PARTS = 16
#: Slots that shingles are dealt to when it is estimated how common they are.
SLOTS = 1 << 20
#: How far a sketch's estimate may lie below the least similarity, in standard deviations.
SLACK_DEVIATIONS = 4


def _shingles(texts: pa.StringArray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of every text, how often each occurs, and its text.
    A text with fewer words is one shingle; one without words has none."""
    hashes, counts = hash_words(texts)
    starts = np.cumsum(counts) - counts
    number = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    first = join_ranges(starts, number)
    text = np.repeat(np.arange(len(counts)), number)
    shingle = Hasher(scramble(hashes))(first, np.minimum(first + words, (starts + counts)[text]))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1]))[: len(text)])
    return shingle[new], np.diff(np.append(new, len(text))), text[new]


def sign(shingle: np.ndarray, weight: np.ndarray, text: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """One row of ``registers`` shingles for each text, 0 where it has none.

    Arrivals are drawn in rounds. A shingle drops out as soon as its time exceeds
    all times in its text's registers, since no later arrival can count.
    """
    first = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    time, draw = np.zeros(len(shingle)), scramble(shingle)
    while len(shingle):
        draw = scramble(draw)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weight
        cell = text * registers + (scramble(draw ^ np.uint64(0xABCD)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, cell, time)
        won = first[cell] == time
        holder[cell[won]] = shingle[won]
        going = time < first.reshape(texts, registers).max(axis=1)[text]
        shingle, weight, text, time, draw = shingle[going], weight[going], text[going], time[going], draw[going]
    return holder.reshape(texts, registers)


def sketch_texts(shingle: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """One row of SKETCH_BINS bytes for each text: 1 to 255 from the smallest shingle of a bin, 0 for an empty bin."""
    mixed = scramble(shingle)
    least = np.full(texts * SKETCH_BINS, np.iinfo(np.uint64).max)
    np.minimum.at(least, text * SKETCH_BINS + (mixed % np.uint64(SKETCH_BINS)).astype(np.int64), mixed)
    marks = np.where(least < np.iinfo(np.uint64).max, (least >> np.uint64(32)) % np.uint64(255) + np.uint64(1), np.uint64(0))
    return marks.astype(np.uint8).reshape(texts, SKETCH_BINS)


def look_similar(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """For each row of two arrays of whole sketches whether the texts may be as similar:
    of the bins that either fills, enough are equal. The slack suits short texts too:
    they fill fewer bins, but these hold nearly all of their shingles."""
    least = similarity - SLACK_DEVIATIONS * np.sqrt(similarity * (1 - similarity) / a.shape[1])
    filled = (a | b) > 0
    return ((a == b) & filled).sum(axis=1) >= least * filled.sum(axis=1)


def shingle_parities(shingle: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """One row of PARITY_PARTS numbers for each text. Each shingle flips one of their bits, so two
    texts differ in at least as many shingles as their parities in bits."""
    bits = PARITY_PARTS * 64
    place = text * bits + (scramble(shingle) % np.uint64(bits)).astype(np.int64)
    return np.packbits(np.bincount(place, minlength=texts * bits) % 2 == 1).view(np.int64).reshape(texts, PARITY_PARTS)


def count_parities(shingle: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The parities of each text with the number of its shingles behind them."""
    return np.column_stack([shingle_parities(shingle, text, texts), np.bincount(text, minlength=texts)])


def differ_little(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """For each row of two arrays of parities as bytes whether the texts may be as similar; true for all that are."""
    a, b = (np.ascontiguousarray(side).view(np.uint64) for side in (a, b))
    bits = np.bitwise_count(a[:, :-1] ^ b[:, :-1]).sum(axis=1, dtype=np.int64)
    return bits <= (a[:, -1] + b[:, -1]) * ((1 - similarity) / (1 + similarity)) + 1e-9


def _as_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one value."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def _add_bands(texts: DataFrame, words: int, weight_power: float) -> DataFrame:
    """``node`` with the keys of its signature's bands, its sketch and its parities."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shingle, times, text = _shingles(part["text"], words)
            signature = sign(shingle, times.astype(float) ** weight_power, text, len(part), BANDS * BAND_REGISTERS)
            keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(part), axis=0)
            for register in range(BAND_REGISTERS):
                keys = scramble(keys.ravel()).reshape(keys.shape) ^ signature[:, register::BAND_REGISTERS]
            some = np.bincount(text, minlength=len(part)) > 0
            offsets = np.append(0, np.cumsum(some * BANDS)).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[some].ravel().view(np.int64)))
            sketch, parities = sketch_texts(shingle, text, len(part)), count_parities(shingle, text, len(part))
            yield pa.RecordBatch.from_arrays([part["node"], bands, _as_binary(sketch), _as_binary(parities)],
                                             ["node", "bands", "sketch", "parities"])

    return texts.select("node", "text").mapInArrow(work, "node binary, bands array<long>, sketch binary, parities binary")


def _members(signed: DataFrame) -> DataFrame:
    """Who shares a band with others: node, band, how many members its group has and the first of them."""
    banded = signed.select("node", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("center")).where("members > 1")
    return banded.join(groups, "band")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of texts that share a band: each with the first of the band's group
    and with the three before it in a block of the group, so pairs grow with the
    members and not with their square."""
    members = members.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / BLOCK_MEMBERS)))
    # A different order in each band brings other neighbours together.
    beside = Window.partitionBy("band", "block").orderBy(F.xxhash64("node", F.col("band") % 4), "node")
    near = members.select("node", F.array("center", *[F.lag("node", n).over(beside) for n in (1, 2, 3)]).alias("others"))
    return near.select("node", F.explode("others").alias("other")).where("other IS NOT NULL AND other <> node").select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _bytes(column: pa.BinaryArray, width: int) -> np.ndarray:
    """Values of ``width`` bytes as the rows of a matrix."""
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    return np.frombuffer(column.buffers()[2], np.uint8)[start : start + len(column) * width].reshape(-1, width)


def _without_strangers(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose parities allow them to be similar enough, so that the full texts of others are never read.
    Most texts that meet by a common passage alone are left out here."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = differ_little(*(_bytes(batch[side], 8 * PARITY_PARTS + 8) for side in ("parities_a", "parities_b")), similarity)
                yield batch.select(["a", "b"]).filter(pa.array(near))

    side = lambda mark: signed.select(F.col("node").alias(mark), F.col("parities").alias(f"parities_{mark}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "parities_a", "parities_b").mapInArrow(work, "a binary, b binary")


def _look_back(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs of rows of one key that have different roots and look similar by their
    sketches. Rows come sorted by key, at most WHOLE_GROUP of each."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        new = [batch["key"].to_numpy(), _bytes(batch["node"], 16), _bytes(batch["root"], 16),
               _bytes(batch["sketch"], SKETCH_BINS), _bytes(batch["parities"], 8 * PARITY_PARTS + 8)]
        seen = len(last[0]) if last else 0
        key, node, root, sketch, parities = (np.concatenate(both) for both in zip(last, new, strict=True)) if last else new
        for back in range(1, WHOLE_GROUP):
            row = np.arange(max(back, seen), len(key))
            row = row[key[row] == key[row - back]]
            if not len(row):
                break
            row = row[(root[row] != root[row - back]).any(axis=1)]
            row = row[differ_little(parities[row], parities[row - back], similarity)]
            row = row[look_similar(sketch[row], sketch[row - back], similarity)]
            if len(row):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n.tobytes() for n in node[at]], pa.binary()) for at in (row, row - back)], ["node", "other"])
        last = [column[-WHOLE_GROUP:] for column in (key, node, root, sketch, parities)]


def _candidates_between(members: DataFrame, signed: DataFrame, roots: DataFrame, texts: DataFrame, words: int,
                        similarity: float) -> DataFrame:
    """Pairs of texts of different classes, from the bands' larger groups, that may be similar enough."""
    large = (members.where(F.col("members") > SMALL_GROUP).select("node", "band", "members")
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    mixed = large.groupBy("band").agg(F.min("root").alias("one"), F.max("root").alias("two")).where("one <> two").select("band")
    large = reliable_checkpoint(large.join(sized(mixed), "band"))
    whole = (large.where(F.col("members") <= WHOLE_GROUP).join(signed, "node").select(F.col("band").alias("key"), "node", "root", "sketch", "parities")
             .repartition("key").sortWithinPartitions("key", "node"))
    found = whole.mapInArrow(lambda batches: _look_back(batches, similarity), "node binary, other binary")
    crowded = large.where(F.col("members") > WHOLE_GROUP).groupBy("node").agg(F.first("root").alias("root"))
    found = found.unionByName(_share_rare_shingles(crowded, texts, words, similarity))
    return found.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _commonness(sets: DataFrame) -> np.ndarray:
    """About how common the shingles of each slot are, as a power of two; 0 if only one text has any.
    The table keeps its size however many shingles there are."""
    slots = (sets.select(F.explode("shingles").alias("shingle")).groupBy(F.pmod("shingle", F.lit(SLOTS)).cast("int").alias("slot"))
             .agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("byte").alias("power")).where("power > 0").toArrow())
    powers = np.zeros(SLOTS, np.uint8)
    powers[slots["slot"].to_numpy()] = slots["power"].to_numpy()
    return powers


def first_shingles(shingle: np.ndarray, number: np.ndarray, powers: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles by which similar texts meet, the text of each, and whether it is among those
    by which a text is found by longer ones. ``number`` tells how many shingles each text has."""
    text = np.repeat(np.arange(len(number)), number)
    power = powers[shingle % SLOTS]
    order = np.lexsort((shingle, power, text))
    from_last = np.repeat(np.cumsum(number), number) - np.arange(len(shingle))
    least = lambda share: np.ceil(share * number - 1e-9)[text]
    # A shingle of one text alone makes no pair, it only takes the first places.
    kept = (from_last >= least(similarity)) & (power[order] > 0)
    return shingle[order][kept], text[kept], (from_last >= least(2 * similarity / (1 + similarity)))[kept]


def _share_rare_shingles(nodes: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Pairs of nodes of different roots, among them all that are similar enough.

    Each text's shingles are put in order, the rarer ones first. Any order that is the same for all texts
    loses no pair, so an estimate of how common they are will do. Of n shingles, a
    similar text that is no shorter shares at least 2t / (1 + t) * n, so one of the first
    n * (1 - t) / (1 + t) + 1 must be among the other's first m * (1 - t) + 1 of m. Only these leave a text. Together, the two
    differ in at most (n + m) * (1 - t) / (1 + t) shingles; pairs whose parities differ in more bits are left out.
    """
    parities = [f"parity_{i}" for i in range(PARITY_PARTS)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shingle, _, text = _shingles(part["text"], words)
            ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(part)))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle.view(np.int64)))
            flips = map(pa.array, shingle_parities(shingle, text, len(part)).T)
            yield pa.RecordBatch.from_arrays([part["node"], part["root"], lists, *flips], ["node", "root", "shingles", *parities])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch["n"].to_numpy() * 8):
                shingle, text, indexed = first_shingles(part["shingles"].flatten().to_numpy(), part["n"].to_numpy(), powers, similarity)
                yield pa.RecordBatch.from_arrays([pa.array(shingle), *(part[c].take(pa.array(text)) for c in ("id", "root")), pa.array(indexed)],
                                                 ["shingle", "id", "root", "indexed"])

    wanted = texts.join(sized(nodes), "node").groupBy("node", "root").agg(F.first("text").alias("text"))
    sets = reliable_checkpoint(wanted.mapInArrow(work, "node binary, root binary, shingles array<long>, " + ", ".join(f"{p} long" for p in parities)).select(
        F.monotonically_increasing_id().alias("id"), "node", "root", F.size("shingles").alias("n"), "shingles", *parities))
    powers = _commonness(sets)
    first = reliable_checkpoint(sets.select("id", "root", "n", "shingles").mapInArrow(choose, "shingle long, id long, root binary, indexed boolean"))
    mixed = first.groupBy("shingle").agg(F.min("root").alias("one"), F.max("root").alias("two")).where("one <> two").select("shingle")
    first = reliable_checkpoint(first.join(sized(mixed), "shingle").join(sets.select("id", "n", *parities), "id"))
    side = lambda rows, mark: rows.select("shingle", *[F.col(c).alias(f"{c}_{mark}") for c in ("root", "id", "n", *parities)])
    flipped = sum((F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in parities), F.lit(0))
    a, b = side(first.where("indexed"), "a").withColumnRenamed("shingle", "shingle_a"), side(first, "b")
    pairs = a.join(b, (F.col("shingle_a") == F.col("shingle")) & (F.col("root_a") != F.col("root_b"))
                   & (F.struct("n_b", "id_b") > F.struct("n_a", "id_a")) & (F.col("n_a") >= similarity * F.col("n_b") - 1e-9)
                   & (flipped <= (F.col("n_a") + F.col("n_b")) * ((1 - similarity) / (1 + similarity)) + 1e-9)).select("id_a", "id_b").distinct()
    name = lambda mark, to: sets.select(F.col("id").alias(f"id_{mark}"), F.col("node").alias(to))
    return pairs.join(name("a", "node"), "id_a").join(name("b", "other"), "id_b").select("node", "other")


def _similar(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose full texts are similar enough."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text_a"):
            sides = []
            for side in ("text_a", "text_b"):
                shingle, _, text = _shingles(part[side], words)
                # The pair's number goes into the hash, so one comparison serves all pairs.
                sides.append((scramble(shingle ^ scramble(text)), text))
            (a, pair), (b, pair_b) = sides
            n = len(part)
            both = np.bincount(pair[np.isin(a, b)], minlength=n)
            union = np.bincount(pair, minlength=n) + np.bincount(pair_b, minlength=n) - both
            good = pa.array(both >= similarity * union - 1e-9)
            yield pa.RecordBatch.from_arrays([part["a"].filter(good), part["b"].filter(good)], ["a", "b"])

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = texts.join(sized(nodes), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    wanted = reliable_checkpoint(wanted)
    with_texts = (pairs.join(wanted.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(wanted.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return with_texts.mapInArrow(work, "a binary, b binary")


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links (a, b) connect it with.

    Each round hangs every node's greater neighbours, then its smaller ones, on
    the smallest neighbour, until only stars are left.
    """
    links = reliable_checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        smallest = lambda rows: rows.groupBy("a").agg(F.min("b").alias("least"))
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (around.join(smallest(around), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = (large.join(smallest(large), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        links = reliable_checkpoint(small)
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY, weight_power: float = 0.0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id (the smallest id in its class),
    class_size, and ``node``, a digest of the text.

    Documents are linked if the Jaccard similarity of their shingles is at least
    ``similarity``; classes are what links connect. Words are compared in lower
    case. Identical texts, also empty ones, are one class; null counts as empty.
    ``weight_power`` weighs a shingle by that power of its frequency in the
    search for candidates; 0 counts every distinct shingle once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.unhex(F.md5(text)).alias("node"))
    signed = reliable_checkpoint(_add_bands(keyed, words, weight_power).groupBy("node").agg(
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch"), F.first("parities").alias("parities")))
    members = reliable_checkpoint(_members(signed))
    link = lambda pairs: _similar(reliable_checkpoint(pairs), keyed.select("node", "text"), words, similarity)
    roots = connect(link(_without_strangers(_candidates(members), signed, similarity)))
    between = reliable_checkpoint(link(_candidates_between(members, signed, roots, keyed.select("node", "text"), words, similarity)))
    if not between.isEmpty():
        roots = connect(between.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    texts = keyed.groupBy("node").agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    rooted = texts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = rooted.groupBy("root").agg(F.min("least_id").alias("class_id"), F.sum("copies").alias("class_size"))
    named = rooted.select("node", "root").join(classes, "root").select("node", "class_id", "class_size")
    return keyed.select("doc_id", "node").join(named, "node").select("doc_id", "class_id", "class_size", "node")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest id, with all columns."""
    others = near_copies(docs, id_col=id_col, text_col=text_col).where(
        ~F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_id"), F.col("node").alias("_node")).distinct()
    node = F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit(""))))
    return docs.join(sized(others), F.col(id_col).eqNullSafe(F.col("_id")) & (node == F.col("_node")), "left_anti")


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return near_copies(read_documents(spark, data_dir)).drop("node")
