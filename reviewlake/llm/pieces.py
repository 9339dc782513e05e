"""Encoding texts with a piece vocabulary, and decoding them.

The best segmentation of a text is the best path through a lattice whose edges
are the substrings found in the piece table. Texts are cut before blanks and
around line breaks, where no piece reaches across, and every distinct segment of
a batch is solved once: all its substrings up to the longest piece are joined to
the table by hash, and a Viterbi fold walks over the positions of all segments
together. Everything happens where the documents lie; nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.arrays import Hasher, join_ranges, scramble, slices, text_slices
from reviewlake.llm.text import read_documents

#: The character that stands for a blank in pieces, and one beyond Unicode for its literal use in a text.
BLANK, LITERAL_BLANK = 0x2581, 0x110000
@dataclass(frozen=True)
class PieceTable:
    """A vocabulary: the hashes of its pieces in order, their ids and scores;
    the id of byte 0; and the bytes that each id stands for."""

    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    first_byte: int
    spelled: tuple[bytes, ...]

    @staticmethod
    def from_model(path: str) -> PieceTable:
        """Read a SentencePiece file with byte pieces. Where its scores are
        merge ranks, a piece of rank r weighs like a word of rank r, -log(r + 1)."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        words = [model.id_to_piece(i) for i in plain]
        if any("\n" in w or chr(BLANK) in w.lstrip(chr(BLANK)) for w in words if len(w) > 1):
            raise ValueError("a piece reaches across a line break or into the next word")
        scores = np.array([model.get_score(i) for i in plain])
        if scores.min() < -1000:
            scores = -np.log1p(np.minimum(-scores, size))
        hashes = np.array([Hasher(scramble(np.array([ord(c) for c in w])))(np.array([0]), np.array([len(w)]))[0] for w in words])
        order = np.argsort(hashes)
        spelled = [b""] * size
        for i, word in zip(plain, words, strict=True):
            spelled[i] = word.replace(chr(BLANK), " ").encode()
        first_byte = model.piece_to_id("<0x00>")
        for byte in range(256):
            spelled[first_byte + byte] = bytes([byte])
        return PieceTable(hashes[order], np.array(plain, np.int32)[order], scores[order], max(map(len, words)),
                          first_byte, tuple(spelled))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in the table, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def _prefilter(table: PieceTable) -> np.ndarray:
    """Which leading 22 bits any piece's hash has; most substrings end here."""
    seen = np.zeros(1 << 22, bool)
    seen[table.hashes >> np.uint64(42)] = True
    return seen


def _solve(chars: np.ndarray, lengths: np.ndarray, table: PieceTable, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of segments that lie one after the other in ``chars``:
    all ids, and their number in each segment."""
    starts = np.cumsum(lengths) - lengths
    room = np.repeat(starts + lengths, lengths) - np.arange(len(chars))
    longest = min(table.longest, int(lengths.max(initial=1)))
    hasher = Hasher(scramble(chars))
    # Edges by length and start. Every character has one, if only by its bytes.
    edge = np.full((longest + 1, len(chars)), -1, np.int32)
    for n in range(1, longest + 1):
        hashes = hasher.of_length(n)
        maybe = np.flatnonzero(seen[hashes >> np.uint64(42)] & (room[: len(hashes)] >= n))
        edge[n, maybe] = table.find(hashes[maybe])
    scores = np.append(table.scores, -np.inf)  # -1 finds the last
    unknown = table.scores.min() - 10
    # best[i + s] is the best score up to character i of segment s.
    node = starts + np.arange(len(starts))
    best = np.full(len(chars) + len(starts), -np.inf)
    best[node] = 0
    back = np.zeros(len(best), np.uint8)
    order = np.argsort(-lengths, kind="stable")
    by_length = -lengths[order]
    for t in range(1, int(lengths.max(initial=0)) + 1):
        active = order[: np.searchsorted(by_length, -t, side="right")]
        end, place = node[active] + t, starts[active] + t
        top, length = np.full(len(active), -np.inf), np.zeros(len(active), np.uint8)
        for n in range(1, min(t, longest) + 1):
            score = scores[edge[n, place - n]]
            if n == 1:
                score = np.maximum(score, unknown)
            score = score + best[end - n]
            better = score > top
            top[better], length[better] = score[better], n
        best[end], back[end] = top, length
    # Walk back from all ends; the places where pieces start give them in order.
    taken = np.zeros(len(chars), np.uint8)
    end, place = node + lengths, starts + lengths
    while len(end):
        step = back[end].astype(np.int64)
        end, place = end - step, place - step
        taken[place] = step
        more = back[end] > 0
        end, place = end[more], place[more]
    at = np.flatnonzero(taken)
    found = edge[taken[at], at]
    segment = np.repeat(np.arange(len(lengths)), lengths)[at]
    code = np.where(chars[at] == LITERAL_BLANK, BLANK, chars[at]).astype(np.int64)
    size = np.where(found >= 0, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
    ids = np.repeat(table.ids[found], size)
    spell = np.repeat(found < 0, size)
    if spell.any():
        nth = join_ranges(np.zeros(len(size), np.int64), size)[spell]
        code, size_of = np.repeat(code, size)[spell], np.repeat(size, size)[spell]
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size_of]
        tail = code >> (6 * (size_of - 1 - nth))
        ids[spell] = table.first_byte + np.where(nth == 0, lead | tail, 0x80 | (tail & 0x3F))
    return ids, np.bincount(segment, weights=size, minlength=len(lengths)).astype(np.int64)


def _encode_texts(texts: list[str], table: PieceTable, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all texts, and how many each has."""
    joined = "".join([" " + t if t else "" for t in texts])
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    if not len(chars):
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    chars = np.where(chars == BLANK, np.uint32(LITERAL_BLANK), np.where(chars == 0x20, np.uint32(BLANK), chars))
    sizes = np.array([len(t) + 1 if t else 0 for t in texts])
    first = np.zeros(len(chars) + 1, bool)
    first[np.cumsum(sizes) - sizes] = True
    blank, line = chars == BLANK, chars == 0x0A
    first[1:-1] |= (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
    starts = np.flatnonzero(first[:-1])
    lengths = np.diff(np.append(starts, len(chars)))
    _, where, which = np.unique(Hasher(scramble(chars))(starts, starts + lengths), return_index=True, return_inverse=True)
    ids, counts = _solve(chars[join_ranges(starts[where], lengths[where])], lengths[where], table, seen)
    pieces = ids[join_ranges((np.cumsum(counts) - counts)[which], counts[which])]
    text_of = np.repeat(np.arange(len(texts)), sizes)[starts]
    return pieces, np.bincount(text_of, weights=counts[which], minlength=len(texts)).astype(np.int64)


def _decode_texts(pieces: np.ndarray, counts: np.ndarray, table: PieceTable) -> pa.StringArray:
    """The texts that some pieces spell, of which each text has so many."""
    lengths = np.array([len(s) for s in table.spelled])
    letters = np.frombuffer(b"".join(table.spelled), np.uint8)
    spelled = letters[join_ranges((np.cumsum(lengths) - lengths)[pieces], lengths[pieces])]
    ends = np.append(0, np.cumsum(lengths[pieces]))[np.append(0, np.cumsum(counts))]
    # The blank before a text's first word is not part of it.
    keep = np.ones(len(spelled), bool)
    keep[ends[:-1][counts > 0]] = False
    ends = ends - np.append(0, np.cumsum(counts > 0))
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(spelled[keep]))


def encode(docs: DataFrame, table: PieceTable, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ``pieces`` (the ids of the text's best segmentation), n_pieces and
    ``restored``, whether decoding them gives the text back. Null counts as
    empty; an empty text has no pieces."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _prefilter(table)
        for part in text_slices(batches):
            pieces, counts = _encode_texts(part["text"].to_pylist(), table, seen)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(pieces, pa.int32()))
            restored = pc.equal(part["text"], _decode_texts(pieces, counts, table))
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(counts, pa.int32()), restored],
                                             ["doc_id", "pieces", "n_pieces", "restored"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(work, f"doc_id {kind}, pieces array<int>, n_pieces int, restored boolean")


def decode(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """doc_id and the text that its ``pieces`` spell."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 4 * pc.list_value_length(batch["pieces"]).to_numpy(zero_copy_only=False)):
                counts = pc.list_value_length(part["pieces"]).to_numpy(zero_copy_only=False)
                text = _decode_texts(part["pieces"].flatten().to_numpy(), counts, table)
                yield pa.RecordBatch.from_arrays([part["doc_id"], text], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(work, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def run_piece_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(read_documents(spark, data_dir), PieceTable.from_model(model))
