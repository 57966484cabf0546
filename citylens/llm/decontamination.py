"""Find benchmark passages in training documents, even where single words were replaced."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.mixing import word_count
from citylens.llm.text import BASE, mix, slices, split_words, word_hashes

#: Words compared (1) and ignored (0) by each seed.
MASKS = ("101111111", "111011000111", "11101001111")
#: Items of so many words, too short for the seeds above to find, have seeds of four words in a row as well.
SHORT, RUN = range(5, 12), "1111"
#: An overlap is so many aligned words (or a whole shorter item) of which this share in percent is equal.
STRETCH, EQUAL = 20, 80
#: Bits of the map of benchmark seeds: 8 MB for any benchmark.
MAP_BITS = 26


def seeds(texts: pa.Array, masks: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, tuple]]:
    """For each mask: hashes, word positions and texts of its seeds, and what ``surroundings`` needs."""
    words = split_words(texts)
    hashes, text = word_hashes(words, fold_case=True), words.text_of()
    last = words.first[1:][text]
    for n, mask in enumerate(masks):
        at = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= last)
        value = np.full(len(at), n + 1, np.uint64)
        for k in (k for k, bit in enumerate(mask) if bit == "1"):
            value = value * np.uint64(BASE) + hashes[at + k]
        yield mix(value), at, text[at], (hashes, words.first)


def surroundings(at: np.ndarray, text: np.ndarray, source: tuple, stretch: int, pad: int) -> np.ndarray:
    """Word hashes from ``stretch`` words before each seed to ``stretch`` after it; ``pad`` outside the text."""
    hashes, first = source
    place = at[:, None] + np.arange(-stretch, stretch)
    inside = (place >= first[text][:, None]) & (place < first[text + 1][:, None])
    return np.where(inside, hashes[np.clip(place, 0, max(0, len(hashes) - 1))].astype(np.uint32) | np.uint32(2), np.uint32(pad))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, masks: Sequence[str] = MASKS, stretch: int = STRETCH, equal: int = EQUAL) -> DataFrame:
    """(doc_id, item_id, matched) for every document that overlaps an item of the benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Texts overlap where ``stretch`` aligned
    words (the whole item, if shorter) hold at least ``equal`` percent equal
    words, A-Z folded; ``matched`` is the largest number of equal words.

    Seeds of both sides are joined on their hashes. Each mask ignores some
    words, so a seed survives replaced words: the three masks together find
    every stretch of 20 words with two replacements, 99 % of those with three
    and 90 % of those with four. Items of 5 to 11 words are also sought by runs of
    four words: all that occur word for word are found, and those of 8 or 9 words
    with any one replaced. A bit map of fixed size stops most other seeds
    before the join, whatever the benchmark's size. Each seed carries the words
    around it, so hits are verified where they meet, without the texts.

    Null texts overlap with nothing, nor do items of fewer than five words, which
    common speech holds anyway. Repeated items or documents give a row for each distinct pair of ids.
    """
    spark = docs.sparkSession
    row = "hash long, id long, around binary"
    plain = lambda df, key: df.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = plain(benchmark, "item_id")
    short = word_count("text").between(SHORT[0], SHORT[-1])

    def seeds_of(masks: Sequence[str], pad: int, bits: Broadcast | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = None if bits is None else bits.value
            for batch in slices(batches):
                for value, at, text, source in seeds(batch.column("text"), masks):
                    if known is not None:
                        cell = value >> np.uint64(64 - MAP_BITS)
                        hit = np.flatnonzero((known[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1))
                        value, at, text = value[hit], at[hit], text[hit]
                    if len(value):
                        around = surroundings(at, text, source, stretch, pad)
                        yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), batch.column("id").take(pa.array(text)),
                                                          pa.array([a.tobytes() for a in around], pa.binary())], names=["hash", "id", "around"])
        return run

    sought = [*masks, RUN] if not items.where(short).isEmpty() else masks
    few = items.where(short).mapInArrow(seeds_of(sought, 1, None), row)
    items = items.where(~short).mapInArrow(seeds_of(masks, 1, None), row).unionByName(few)
    cell = F.shiftrightunsigned("hash", 64 - MAP_BITS)
    words = items.groupBy(F.shiftright(cell, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - MAP_BITS}) & 63 as int))")).alias("bits")).toPandas()
    known = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    known[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    hits = plain(docs, "doc_id").mapInArrow(seeds_of(sought, 0, spark.sparkContext.broadcast(known)), row)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, 2 * stretch) for c in ("around", "item"))
            same = np.pad(np.cumsum(a == b, axis=1), ((0, 0), (1, 0)))
            best = (same[:, stretch:] - same[:, :-stretch]).max(1)
            length = np.minimum((b != 1).sum(1), stretch)
            keep = np.flatnonzero(100 * best >= equal * length)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(keep)), batch.column("item_id").take(pa.array(keep)), pa.array(best[keep])],
                                             names=["doc_id", "item_id", "matched"])

    met = hits.join(items.select("hash", F.col("id").alias("item_id"), F.col("around").alias("item")), "hash")
    return (met.select("id", "around", "item_id", "item").mapInArrow(verify, "doc_id long, item_id long, matched long")
            .groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched")))


def leaked_items(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of documents and the benchmark items they hold."""
    return find_overlaps(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
