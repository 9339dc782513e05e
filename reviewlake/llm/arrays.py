"""Working on all texts of a batch at once: substring hashes, words, ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Characters or bytes of text that are worked on together.
SLICE_CHARS = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_computed: dict[np.uint64, np.ndarray] = {}


def _powers(n: int, base: np.uint64) -> np.ndarray:
    """base ** 0 to base ** n, modulo 2 ** 64; kept for the next call."""
    if len(_computed.get(base, ())) <= n:
        out = np.full(max(n, SLICE_CHARS) + 1, base, np.uint64)
        out[0] = 1
        _computed[base] = np.cumprod(out, dtype=np.uint64)
    return _computed[base][: n + 1]


def scramble(values: np.ndarray) -> np.ndarray:
    """Each number as 64 evenly spread bits, always the same."""
    mixed = values.astype(np.uint64) + _BASE
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class Hasher:
    """64-bit hashes of any ranges of an array of scrambled numbers, from running sums."""

    def __init__(self, scrambled: np.ndarray):
        self.sums = np.zeros(len(scrambled) + 1, np.uint64)
        np.cumsum(scrambled * _powers(len(scrambled), _BASE)[:-1], out=self.sums[1:])
        self.inverse = _powers(len(scrambled), _INVERSE)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def of_length(self, n: int) -> np.ndarray:
        """The hashes of all ranges of n numbers, by their start."""
        return (self.sums[n:] - self.sums[:-n]) * self.inverse[: len(self.sums) - n]


def join_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def slices(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about SLICE_CHARS; a longer row may be alone."""
    run = np.cumsum(sizes) // SLICE_CHARS
    edges = np.flatnonzero(np.diff(run, prepend=-1, append=-1))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        yield batch.slice(start, end - start)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, np.diff(_offsets(batch[column])))


def _offsets(texts: pa.StringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SCRAMBLED = scramble(_LOWER)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def hash_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of some non-null texts, and how many words each
    text has. Words are separated by blanks, tabs and line breaks; the letters
    A-Z count as lower case."""
    offsets = _offsets(texts).astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    letters = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    word = ~_SPACE[letters]
    # A word starts and ends at blanks and where the next text begins.
    new_text = np.zeros(len(letters) + 1, bool)
    new_text[offsets] = True
    starts = np.flatnonzero(word & (new_text[:-1] | np.append(True, ~word[:-1])))
    ends = np.flatnonzero(word & (new_text[1:] | np.append(~word[1:], True))) + 1
    return Hasher(_SCRAMBLED[letters])(starts, ends), np.diff(np.searchsorted(starts, offsets))

