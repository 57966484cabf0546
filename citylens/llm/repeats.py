"""A counting sketch that tells which hashes may occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from citylens.llm.text import slices

#: Cells counted together: one row of the sketch.
BLOCK_BITS = 16
#: Limits of the sketch's cells. The upper one keeps the broadcast map at 32 MB (one bit for each cell).
MIN_BITS, MAX_BITS = 18, 28
#: Hashes that a task gathers before it sends a sketch of them.
SKETCHED = 6 << 20
#: Cells with exceptional counts that are kept with their counts, at most.
HEAVY = 1 << 20


class Repeats:
    """Which cells were hit twice or more, and rough counts of the busiest ones.

    A hash shares its cell with others, so counts are never too low: a hash
    reported as single occurs once in the corpus, while one reported as
    repeated may still be single.
    """

    def __init__(self, bits: int, twice: np.ndarray, heavy: np.ndarray, counts: np.ndarray):
        self.parts = bits, twice, heavy, counts
        self.shift, self.twice, self.heavy, self.counts = np.uint64(64 - bits), twice, heavy, counts

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """The arguments that make this sketch again, sent to all executors; they need not have this package."""
        return spark.sparkContext.broadcast(self.parts)

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        cell = hashes >> self.shift
        return (self.twice[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def estimates(self, hashes: np.ndarray) -> np.ndarray:
        """0 for hashes that are single for certain, else 1 or the count of a busy cell."""
        out = self.repeated(hashes).astype(np.int64)
        if len(self.heavy):
            some = np.flatnonzero(out)
            cell = hashes[some] >> self.shift
            at = np.minimum(np.searchsorted(self.heavy, cell), len(self.heavy) - 1)
            hit = self.heavy[at] == cell
            out[some[hit]] = self.counts[at[hit]]
        return out


def count_repeats(df: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], expected: int) -> Repeats:
    """Count the hashes that ``hashes`` gives for each batch of ``df`` (``text``).

    Each task makes sparse sketches of its own; they are summed in
    blocks of cells, one streamed block after another, and only the bit map
    of repeated cells and a bounded number of busy cells reach the driver.
    ``expected`` (about how many hashes there are) sets the number of cells, two
    for each hash, within fixed limits. Beyond the upper limit more
    hashes are reported as repeated; none is ever missed.
    """
    bits = min(MAX_BITS, max(MIN_BITS, int(max(1, expected)).bit_length() + 1))
    least = max(32, expected // HEAVY)

    def block_rows(parts: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.concatenate(parts)
        parts.clear()
        cells.sort()
        first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])).astype(np.uint32)
        counts, cells = np.diff(first, append=np.uint32(len(cells))), cells[first]
        block = cells >> np.uint32(BLOCK_BITS)
        cuts = [*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(cells)]
        low, counts = (cells & np.uint32((1 << BLOCK_BITS) - 1)).astype(np.uint16), counts.astype(np.uint32)
        once = counts == 1
        rows = [(int(block[a]), low[a:b][once[a:b]].tobytes(), low[a:b][~once[a:b]].tobytes(), counts[a:b][~once[a:b]].tobytes())
                for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                                          names=["block", "once", "more", "counts"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in slices(batches):
            held.append((hashes(batch) >> np.uint64(64 - bits)).astype(np.uint32))
            count += len(held[-1])
            if count >= SKETCHED:
                yield block_rows(held)
                held, count = [], 0
        if count:
            yield block_rows(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, at = np.zeros(1 << BLOCK_BITS, np.int64), None

        def done() -> pa.RecordBatch:
            busy = np.flatnonzero(total >= least)
            return pa.RecordBatch.from_pydict({
                "block": pa.array([at], pa.int32()), "twice": [np.packbits(total >= 2, bitorder="little").tobytes()],
                "busy": [busy.astype(np.uint16).tobytes()], "counts": [total[busy].tobytes()]})

        for batch in batches:
            for block, once, more, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if block != at:
                    if at is not None:
                        yield done()
                    at = block
                    total[:] = 0
                total[np.frombuffer(once, np.uint16)] += 1
                total[np.frombuffer(more, np.uint16)] += np.frombuffer(counts, np.uint32)
        if at is not None:
            yield done()

    merged = (df.mapInArrow(sketch, "block int, once binary, more binary, counts binary")
              .repartition("block").sortWithinPartitions("block")
              .mapInArrow(merge, "block int, twice binary, busy binary, counts binary"))
    twice = np.zeros(1 << (bits - 3), np.uint8)
    width = 1 << (BLOCK_BITS - 3)
    heavy, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for row in sorted(merged.collect(), key=lambda r: r["block"]):
        twice[row["block"] * width:(row["block"] + 1) * width] = np.frombuffer(row["twice"], np.uint8)
        heavy.append(np.frombuffer(row["busy"], np.uint16).astype(np.uint64) + np.uint64(row["block"] << BLOCK_BITS))
        counts.append(np.frombuffer(row["counts"], np.int64))
    return Repeats(bits, twice, np.concatenate(heavy), np.concatenate(counts))
