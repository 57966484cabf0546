"""Which sets of tokens may have a similar partner in a corpus, found before any whole set is stored or shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.text import pieces, slices

#: Limits of the bits of a place in the map of sets. The upper one keeps the map at 32 MB.
MIN_BITS, MAX_BITS = 17, 28
#: Places whose hits are counted together.
RANGE_BITS = 16
#: Tokens that a task gathers before it sends them, and those compared together (about).
GATHERED, COMPARED = 2 << 20, 1 << 18


def level(size: np.ndarray) -> np.ndarray:
    """The logarithm of the number of prefix tokens that sets of ``size`` share at least with their partners."""
    return np.minimum(np.frexp(np.maximum(size // 16, 1))[1] - 1, 15)


def prefixes(size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(length, level): how long the prefix of each set is, and how many of its tokens a partner holds (2^level).

    In one common order of tokens, the first ``size - needed + m`` tokens of two linked
    sets have m in common. The smaller set's m counts, and it has at least ``needed`` tokens.
    """
    needed = -(-size * percent // 100)
    return np.minimum(size, size - needed + (1 << level(size))), level(needed)


def packed(key: np.ndarray, names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    """A row for each value of ``key`` with the bytes of its part of each column."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    cuts = [*np.flatnonzero(np.diff(key, prepend=-1)).tolist(), len(key)]
    parts = ([c[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for c in (c[order] for c in columns))
    return pa.RecordBatch.from_arrays([pa.array(key[cuts[:-1]], pa.int32()), *(pa.array(p, pa.binary()) for p in parts)], names=names)


def joined(rows: Iterator[tuple[tuple, pa.RecordBatch]], column: int) -> np.ndarray:
    return np.frombuffer(b"".join(v for _, r in rows for v in r.column(column).to_pylist()), np.uint32)


class Partners:
    """A map of the places of sets that may have a partner; others share their places, so some have none."""

    def __init__(self, bits: int, marks: np.ndarray):
        self.parts, self.bits, self.marks = (bits, marks), bits, marks

    def broadcast(self, spark: SparkSession) -> Broadcast:
        return spark.sparkContext.broadcast(self.parts)

    def possible(self, place: np.ndarray) -> np.ndarray:
        place = place & ((1 << self.bits) - 1)
        return (self.marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1

    def count(self) -> int:
        return int(np.bitwise_count(self.marks).sum())


def place(*keys: str) -> Column:
    """The place of a set, from the columns that name it."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << MAX_BITS)).alias("place")


def find_partners(df: DataFrame, sets: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], percent: int, expected: int, rows: int) -> Partners:
    """Which rows of ``df`` (``place``, ``text``) may have a Jaccard similarity of ``percent`` or more with another row.

    ``sets`` gives the tokens of a batch's sets, distinct and sorted in each, and the size of each set.
    Only prefixes travel, as 8 bytes for each token, and only the places of those that occur twice go
    on to be counted. No linked set is missed. Neither memory nor accuracy depends on how
    many different tokens a corpus has: ``expected`` (about how many there are) sets the number of
    blocks in which they are compared, and ``rows`` the size of the map.
    """
    bits = min(MAX_BITS, max(MIN_BITS, (16 * rows).bit_length()))
    blocks = 1 << min(16, max(4, (expected // 3 // COMPARED).bit_length()))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def send() -> pa.RecordBatch:
            tokens, places = (np.concatenate(c) for c in zip(*held))
            return packed((tokens & np.uint64(blocks - 1)).astype(np.int32), ["block", "tokens", "places"], (tokens >> np.uint64(blocks.bit_length() - 1)).astype(np.uint32), places)

        for batch in slices(batches):
            tokens, size = sets(batch)
            length, shared = prefixes(size, percent)
            early = np.arange(len(tokens)) - np.repeat(np.cumsum(size) - size, size) < np.repeat(length, size)
            where = (batch.column("place").to_numpy() & ((1 << bits) - 1)) | (shared.astype(np.int64) << MAX_BITS)
            held.append((tokens[early], np.repeat(where.astype(np.uint32), length)))
            count += len(held[-1][0])
            if count >= GATHERED:
                yield send()
                held, count = [], 0
        if count:
            yield send()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        names = ["range", "places"]
        for _, block in groupby(pieces(batches, ["block"]), itemgetter(0)):
            block = list(block)
            tokens, places = joined(block, 1), joined(block, 2)
            order = np.argsort(tokens)
            same = np.diff(tokens[order]) == 0
            held.append(places[order[np.append(same, False) | np.append(False, same)]])
            count += len(held[-1])
            if count >= GATHERED:
                hits = np.concatenate(held)
                yield packed(((hits & np.uint32((1 << MAX_BITS) - 1)) >> np.uint32(RANGE_BITS)).astype(np.int32), names, hits)
                held, count = [], 0
        if count:
            hits = np.concatenate(held)
            yield packed(((hits & np.uint32((1 << MAX_BITS) - 1)) >> np.uint32(RANGE_BITS)).astype(np.int32), names, hits)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (number,), runs in groupby(pieces(batches, ["range"]), itemgetter(0)):
            hits, least = np.zeros(1 << RANGE_BITS, np.int64), np.full(1 << RANGE_BITS, 31)
            for run in runs:
                found = joined([run], 1)
                low = found & np.uint32((1 << RANGE_BITS) - 1)
                hits += np.bincount(low, minlength=len(hits))
                np.minimum.at(least, low, found >> np.uint32(MAX_BITS))
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(hits >= 1 << least, bitorder="little").tobytes()])],
                                             names=["range", "marks"])

    found = (df.mapInArrow(scatter, "block int, tokens binary, places binary").repartition("block").sortWithinPartitions("block")
             .mapInArrow(match, "range int, places binary").repartition("range").sortWithinPartitions("range")
             .mapInArrow(tally, "range int, marks binary"))
    marks, width = np.zeros(1 << (bits - 3), np.uint8), 1 << (RANGE_BITS - 3)
    for row in found.collect():
        marks[row["range"] * width:(row["range"] + 1) * width] = np.frombuffer(row["marks"], np.uint8)
    return Partners(bits, marks)
