"""Scoring texts with an n-gram language model.

The model is the counts of all words, pairs and triples of the training texts.
None is left out, and no task and not the driver ever holds them all. Texts are
dealt to slices. Each slice sends its n-grams, every one once and with its count,
to the tasks that each add up a range of hashes, and gets the totals back. So it
has all counts that its texts need, however rare the n-grams are, and a frequent
n-gram weighs no more than a rare one.

The hashes that a slice sends are rising numbers, written in Elias-Fano form.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.arrays import hash_words, scramble, text_slices
from reviewlake.llm.text import read_documents
from reviewlake.session import reliable_checkpoint

#: Words in the longest n-grams.
ORDER = 3
#: The hash that stands for the end of a text, and for what is before its first word.
END = np.uint64(0x5DEECE66D)
#: Documents whose id has this CRC-32 remainder are held out of training.
FOLDS, HELD_OUT = 7, 2
#: Bytes of text in a slice, at most about.
SLICE_BYTES = 16_000_000
#: Bits of an n-gram's hash, and how many of them are written as they are.
HASH_BITS, LOW_BITS = 56, 40
#: How much the shorter n-gram's probability may count, in occurrences of the context. Each
#: length of n-grams has its own: a pair says little until it is frequent, a triple much at once.
STRENGTHS = tuple(itertools.product((1.0, 10.0, 1e3, 1e5), repeat=ORDER - 1))


def pack_rising(values: np.ndarray) -> bytes:
    """Sorted numbers below 2 ** HASH_BITS in Elias-Fano form: low bytes as they are, the rest in unary."""
    high = (values >> np.uint64(LOW_BITS)).astype(np.int64) + np.arange(len(values))
    unary = np.zeros(high[-1] + 1 if len(high) else 0, np.uint8)
    unary[high] = 1
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : LOW_BITS // 8].tobytes() + np.packbits(unary).tobytes()


def unpack_rising(packed: bytes, size: int) -> np.ndarray:
    data, split = np.frombuffer(packed, np.uint8), size * LOW_BITS // 8
    low = np.zeros((size, 8), np.uint8)
    low[:, : LOW_BITS // 8] = data[:split].reshape(size, LOW_BITS // 8)
    high = np.flatnonzero(np.unpackbits(data[split:])) - np.arange(size)
    return low.view("<u8").ravel() | (high.astype(np.uint64) << np.uint64(LOW_BITS))


def _pack_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype(np.int64).tobytes(), "zstd", asbytes=True)


def _unpack_counts(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size * 8, "zstd", asbytes=True), np.int64)


def _grams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the n-grams that end at each word of some texts and at each
    text's end, a row for each length; and the number of each one's text. Only
    hashes of single words are odd."""
    parts = [hash_words(part["text"]) for part in text_slices(texts.to_batches())]
    words, counts = (np.concatenate(side) for side in zip(*parts, strict=True))
    tokens = np.insert(words, np.cumsum(counts), END)
    text = np.repeat(np.arange(len(counts)), counts + 1)
    first = np.diff(text, prepend=-1) > 0
    cut, one = np.uint64(64 - HASH_BITS), np.uint64(1)
    grams = [scramble(tokens) >> cut | one]
    for length in range(2, ORDER + 1):
        before = np.where(first, END, np.roll(grams[-1], 1))
        grams.append(scramble(scramble(before + np.uint64(length)) ^ tokens) >> cut & ~one)
    return np.stack(grams), text


def _ask(texts: pa.Table, bits: int) -> pa.Table:
    """A slice's distinct n-grams, a row for each range of hashes, with their counts if it is for training."""
    grams = _grams(texts)[0].ravel()
    grams.sort()
    new = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts = np.diff(np.append(new, len(grams))) * texts["trained"][0].as_py()
    grams = grams[new]
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(HASH_BITS - bits)
    edges = np.append(np.searchsorted(grams, starts), len(grams))
    spans = list(zip(edges[:-1], edges[1:], strict=True))
    return pa.table({
        "range": pa.array(np.arange(1 << bits)), "slice": pa.array(np.full(1 << bits, texts["slice"][0].as_py())),
        "size": pa.array(np.diff(edges)),
        "grams": pa.array([pack_rising(grams[a:b] - start) for (a, b), start in zip(spans, starts, strict=True)], pa.binary()),
        "counts": pa.array([_pack_counts(counts[a:b]) for a, b in spans], pa.binary())})


def _answer(asked: pa.Table) -> pa.Table:
    """The total counts of the n-grams that slices have sent to a range, and how
    many words and different words of the training texts are in the range."""
    sizes = asked["size"].to_numpy()
    unpack = lambda name, how: np.concatenate([how(data.as_py(), n) for data, n in zip(asked[name], sizes, strict=True)])
    grams, counts = unpack("grams", unpack_rising), unpack("counts", _unpack_counts)
    order = np.argsort(grams)
    grams = grams[order]
    new = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    sums = np.add.reduceat(counts[order], new) if len(new) else counts
    totals = np.empty_like(counts)
    totals[order] = np.repeat(sums, np.diff(np.append(new, len(grams))))
    words = sums[grams[new] % np.uint64(2) == 1]
    ends = np.cumsum(sizes)
    return pa.table({
        "slice": asked["slice"], "range": asked["range"], "size": asked["size"],
        "counts": pa.array([_pack_counts(totals[end - n : end]) for n, end in zip(sizes, ends, strict=True)], pa.binary()),
        "tokens": pa.array(np.full(len(sizes), words.sum())), "kinds": pa.array(np.full(len(sizes), (words > 0).sum()))})


def _probabilities(counts: np.ndarray, first: np.ndarray, total: int, without: int = 0) -> Iterator[np.ndarray]:
    """The probability of each word after those before it, for each of STRENGTHS.
    That of an n-gram mixes its share in its context with the probability of the n-gram without the first
    word. ``without`` 1 predicts each word from all other occurrences."""
    # Each text has one beginning and one end, so they are equally frequent.
    contexts = [np.where(first, counts[0][-1], np.roll(shorter, 1)) - without for shorter in counts[:-1]]
    mixed, used = [(counts[0] + 1 - without) / (total - without)], ()
    for strengths in STRENGTHS:
        # Neighbouring combinations begin alike; what they share is kept.
        same = next((i for i, (a, b) in enumerate(zip(used, strengths, strict=False)) if a != b), len(used))
        del mixed[same + 1 :]
        for i in range(same, len(strengths)):
            mixed.append((counts[i + 1] - without + strengths[i] * mixed[-1]) / (contexts[i] + strengths[i]))
        used = strengths
        yield mixed[-1]


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The texts of a slice by the counts of their n-grams, for each of STRENGTHS."""
    grams, text = _grams(texts)
    answers = answers.sort_by("range")
    known = np.concatenate([_unpack_counts(data.as_py(), n.as_py()) for data, n in zip(answers["counts"], answers["size"], strict=True)])
    order = np.argsort(grams, axis=None)
    grams = grams.ravel()[order]
    new = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    # The hashes' memory takes the counts.
    counts = grams.view(np.int64)
    counts[order] = np.repeat(known, np.diff(np.append(new, len(grams))))
    counts = counts.reshape(ORDER, -1)
    del order, new, known
    tokens = sum(answers["tokens"].to_pylist())
    total, first, n = tokens + sum(answers["kinds"].to_pylist()) + 1, np.diff(text, prepend=-1) > 0, len(texts)
    per_text = lambda values: np.bincount(text, weights=values, minlength=n)
    scores = np.stack([per_text(np.log10(p)) for p in _probabilities(counts, first, total)], axis=1)
    # The first row has the fits of the whole slice.
    fits = [float(np.log10(p).sum()) for p in _probabilities(counts, first, total, 1)] if texts["trained"][0].as_py() else None
    return pa.table({
        "doc_id": texts["doc_id"], "trained": texts["trained"], "n_tokens": pa.array(np.bincount(text, minlength=n)),
        "n_known": pa.array(per_text(counts[0] > 0).astype(np.int64)), "train_tokens": pa.array(np.full(n, tokens)),
        "base_score": pa.array(per_text(np.log10((counts[0] + 1) / total))),
        "scores": pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(STRENGTHS)), pa.array(scores.ravel(), pa.float32())),
        "fits": pa.array([fits] + [None] * (n - 1), pa.list_(pa.float64()))})


def held_out(id_col: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds, and score every row.

    One row per document: doc_id, trained, n_tokens (words and the end),
    n_known (seen in training), train_tokens, base_score (log10 probability by
    smoothed word counts alone) and score (by the model). Null texts are empty;
    an empty text is its end. Without training rows every score is 0.

    Of STRENGTHS, those count that make the training texts most likely when
    each word is predicted from the others. Repeated rows count as often as they
    occur, texts of any length are scored whole, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("trained"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(size, 1) / SLICE_BYTES)))
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << bits)) * 2 + F.col("trained").cast("long")
    slices = texts.withColumn("slice", number)
    asked = slices.groupBy("slice").applyInArrow(
        lambda part: _ask(part, bits), "range long, slice long, size long, grams binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(
        _answer, "slice long, range long, size long, counts binary, tokens long, kinds long")
    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = reliable_checkpoint(slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        _score, f"doc_id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                "scores array<float>, fits array<double>"))
    fits = scored.agg(*[F.coalesce(F.sum(F.col("fits")[i]), F.lit(0.0)) for i in range(len(STRENGTHS))]).first()
    return scored.withColumn("score", F.col("scores")[int(np.argmax(fits))].cast("double")).drop("scores", "fits")


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability, learnt from those that are not held out."""
    scores = score_texts(read_documents(spark, data_dir), ~held_out())
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
