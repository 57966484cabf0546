"""Words of many texts at once: boundaries, hashes and windows as NumPy arrays.

A word is a maximal run of characters other than the six ASCII spaces. UTF-8
never uses those bytes inside a longer character, so the functions work on the
bytes of an Arrow string column without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time, so that the temporary arrays stay in the cache.
SLICE = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(fold_case: bool) -> np.ndarray:
    code = np.arange(256, dtype=np.uint64)
    if fold_case:
        code[65:91] += np.uint64(32)
    values = mix(code + np.uint64(BASE))
    values[[32, *range(9, 14)]] = 0
    return values


def _letter_values() -> np.ndarray:
    values = byte_values(True)
    values[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 0
    return values


SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
PLAIN, FOLDED, LETTERS = byte_values(False), byte_values(True), _letter_values()
#: A factor for each position in a word; positions repeat after 4096 bytes with another multiplier.
PLACE = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


class Words(NamedTuple):
    """``first[d]`` to ``first[d + 1]`` are text ``d``'s words; ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts and ends; null texts are empty."""
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        _, bounds = raw_bytes(batch.column(text))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + limit, "right")) - 1)
            yield batch.slice(a, b - a)
            a = b


def split_words(texts: pa.Array, gaps: np.ndarray = SPACE) -> Words:
    """Find the words of every text in the column; ``gaps`` says of each byte value whether it separates words."""
    data, bounds = raw_bytes(texts)
    inside = ~gaps[data]
    full = bounds[1:] > bounds[:-1]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads, tails = bounds[:-1][full], bounds[1:][full] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``fold_case`` makes A-Z equal to a-z."""
    return mix(word_sums(words, FOLDED if fold_case else PLAIN) + (words.end - words.start).astype(np.uint64))


def bare_word_hashes(words: Words) -> np.ndarray:
    """As ``word_hashes`` with A-Z folded and ASCII punctuation after a word left out."""
    return mix(word_sums(words, LETTERS))


def beginnings(words: Words, length: int) -> np.ndarray:
    """A hash of each word's first ``length`` bytes, A-Z folded; 0 for words that are no longer than that."""
    out = np.zeros(len(words.start), np.uint64)
    long = np.flatnonzero(words.end - words.start > length)
    for k in range(length):
        out[long] += FOLDED[words.data[words.start[long] + k]] * PLACE[k]
    out[long] = mix(out[long] + np.uint64(length))
    return out


def word_sums(words: Words, table: np.ndarray) -> np.ndarray:
    """Sum each word's byte values, weighted by position; ``table`` has 0 for bytes between words."""
    out = np.empty(len(words.start), np.uint64)
    a = 0
    while a < len(out):
        low = words.start[a]
        b = max(a + 1, int(np.searchsorted(words.end, low + SLICE, "right")))
        high, begin = words.end[b - 1], words.start[a:b] - low
        place = np.arange(high - low) - np.repeat(begin, np.diff(begin, append=high - low))
        value = table[words.data[low:high]] * PLACE[place & 4095]
        if place.max() > 4095:
            value *= (place.astype(np.uint64) >> np.uint64(12)) * np.uint64(2) + np.uint64(1)
        out[a:b] = np.add.reduceat(value, begin)
        a = b
    return out


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive values; item i covers values i to i + length - 1.

    Runs are put together from runs whose lengths are powers of two, so the
    work grows with the logarithm of the length.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, done, part, width, left = None, 0, hashes, 1, length
    while left:
        factor = np.uint64(pow(BASE, width, 1 << 64))
        if left & 1:
            out = part[:] if out is None else out[:len(part) - done] * factor + part[done:done + len(out)]
            done += width
        left >>= 1
        if left:
            part = part[:-width] * factor + part[width:]
            width *= 2
    return mix(out[:count])


def whole_windows(words: Words, length: int) -> np.ndarray:
    """Positions of the words at which ``length`` consecutive words of one text start."""
    last = np.repeat(words.first[1:], words.counts())
    return np.flatnonzero(np.arange(len(last)) + length <= last)


def shingle_sets(words: Words, hashes: np.ndarray, length: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``length`` words, sorted by hash.

    A text with fewer words has its whole sequence as the only run; a text
    without words has none.
    """
    runs = rolling(hashes, length)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= length:
            out.append(np.unique(runs[a:b - length + 1]))
        else:
            out.append(rolling(hashes[a:b], b - a) if b > a else runs[:0])
    return out


def pieces(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """(key, rows) for each run of equal ``keys`` in each batch; a run that goes on in the next batch comes again."""
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            changed |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield tuple(c[a] for c in columns), batch.slice(a, b - a)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key from batches that arrive sorted by ``keys``, one table at a time."""
    for _, runs in groupby(pieces(batches, keys), itemgetter(0)):
        yield pa.Table.from_batches([rows for _, rows in runs])
