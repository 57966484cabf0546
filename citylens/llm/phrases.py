"""Phrases whose words stand together more often than their parts would by chance."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.text import Words, byte_values, groups, mix, rolling, split_words, word_sums
from citylens.session import materialize

#: Bytes between words, and those among them that also end a piece.
BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
GAP = BREAK | np.isin(np.arange(256), [9, 32])
LOWER = np.frombuffer(bytes(range(256)).lower().replace(b"\t", b" "), np.uint8)
FOLDED = np.where(GAP, np.uint64(0), byte_values(True))
#: Bytes of text that one step reads, and phrase occurrences that one summary covers, about.
CHUNK_BYTES, PART_MASS = 8 << 20, 20_000_000
#: Bits of a phrase's hash that tell it from others of its part.
CODE_BITS = 27
#: Counters of a summary for each one that the guarantee needs; more leave fewer rare phrases among the survivors.
SPARE = 4
COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("count", pa.int64())])


class Phrases:
    """The words of some texts, and a hash of the phrase of each length that starts at each word."""

    def __init__(self, table: pa.Table):
        self.words: Words = split_words(table.column("text"), GAP)
        hashes = mix(word_sums(self.words, FOLDED) + (self.words.end - self.words.start).astype(np.uint64))
        langs = table.column("lang").to_pylist()
        salt = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
        text = self.words.text_of()
        self.hashes, self.salt = hashes, np.array([salt[lang] for lang in langs], np.uint64)[text]
        self.piece = np.cumsum(BREAK[self.words.data])[self.words.start] + text

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of all phrases with ``length`` words inside one piece."""
        count = max(0, len(self.piece) - length + 1)
        at = np.flatnonzero(self.piece[:count] == self.piece[length - 1:])
        return at, mix(rolling(self.hashes, length)[at] + self.salt[at])

    def spelled(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that start at the words ``first``, A-Z folded, with single spaces."""
        words = (first[:, None] + np.arange(length)).ravel()
        size = self.words.end[words] - self.words.start[words]
        size[np.arange(len(size)) % length < length - 1] += 1
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.words.start[words] - ends + size, size)
        bounds = np.append(0, ends[length - 1::length]).astype(np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(LOWER[self.words.data[at]]))


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes (32 bits), sorted, with the sums of their counts (below 2^32 each)."""
    both = np.sort(codes.astype(np.uint64) << np.uint64(32) | counts.astype(np.uint64))
    codes = (both >> np.uint64(32)).astype(np.uint32)
    head = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[head], np.add.reduceat((both & np.uint64(0xFFFFFFFF)).astype(np.int64), head) if len(head) else np.empty(0, np.int64)


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by ``error`` at most.

    Every merge that leaves too many counters lowers all of them by the largest
    one that must go. That takes more than ``capacity`` times as much mass as it adds to
    the error, so ``error`` stays below mass / capacity whatever the order of merges.
    """

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.codes, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.codes, self.counts = summed(np.concatenate([self.codes, codes]), np.concatenate([self.counts, counts]))
        if len(self.codes) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            kept = self.counts > cut
            self.codes, self.counts, self.error = self.codes[kept], self.counts[kept] - cut, self.error + cut

    def reaching(self, least: int) -> np.ndarray:
        """All codes that may occur ``least`` times or more."""
        return self.codes[self.counts + self.error >= least]


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, words, count) of all phrases of up to ``longest`` words that occur ``least`` times or more.

    Rows with 0 words hold the number of all words of each language. ``docs`` has ``lang`` and ``text`` without nulls.

    1. Chunks of documents send hashes of their phrases with counts, packed, to the part that each hash falls in.
       A part merges them into a summary with more counters than its mass divided by ``least``,
       so no frequent phrase is lost, and tells each chunk which of its hashes survive.
    2. Chunks spell and count their surviving phrases exactly. Counts travel packed to the parts, which add them up.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, size // CHUNK_BYTES)
    part_bits = int(size // 6 * longest // PART_MASS).bit_length()
    shift, mask = np.uint64(64 - part_bits - CODE_BITS), np.uint64((1 << CODE_BITS) - 1)
    chunked = docs.select("lang", "text", F.pmod(F.xxhash64("key", "text"), F.lit(chunks)).alias("chunk")).repartition("chunk")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["chunk"]):
            phrases = Phrases(table)
            cells = np.sort(np.concatenate([phrases.of_length(n)[1] >> shift for n in range(1, longest + 1)]))
            head = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[:len(cells)])
            cells, counts = cells[head], np.diff(head, append=len(cells))
            part, rows = (cells >> np.uint64(CODE_BITS)).astype(np.int64), []
            cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(cells))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                steps = np.diff((cells[a:b] & mask).astype(np.int64), prepend=0)
                steps = steps.astype(np.uint16 if steps.max() < 1 << 16 else np.uint32)
                often = np.flatnonzero(counts[a:b] > 1).astype(np.uint32)
                rows.append((int(part[a]), b - a, steps.tobytes(), often.tobytes(), counts[a:b][often].astype(np.uint32).tobytes()))
            if rows:
                part, distinct, steps, often, counts = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(part, pa.int64()), "chunk": pa.array([table.column("chunk")[0].as_py()] * len(rows), pa.int64()),
                    "distinct": pa.array(distinct, pa.int64()), "steps": steps, "often": often, "counts": counts})

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
        steps = np.frombuffer(row["steps"], np.uint16 if len(row["steps"]) == 2 * row["distinct"] else np.uint32)
        counts = np.ones(row["distinct"], np.int64)
        counts[np.frombuffer(row["often"], np.uint32)] = np.frombuffer(row["counts"], np.uint32)
        return np.cumsum(steps, dtype=np.uint32), counts

    def survive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["part"]):
            rows = table.to_pylist()
            mass = sum(r["distinct"] + int(np.frombuffer(r["counts"], np.uint32).sum()) - len(r["counts"]) // 4 for r in rows)
            summary, held, gathered = Summary(SPARE * mass // least + 1), [], 0
            for row in rows:
                held.append(unpack(row))
                gathered += row["distinct"]
                if gathered > 2 * summary.capacity or row is rows[-1]:
                    summary.merge(*map(np.concatenate, zip(*held)))
                    held, gathered = [], 0
            known, answers = summary.reaching(least), []
            for row in rows if len(known) else ():
                codes, _ = unpack(row)
                at = np.minimum(np.searchsorted(codes, known), len(codes) - 1)
                here = known[codes[at] == known].astype(np.int64)
                if len(here):
                    answers.append((row["chunk"], (here + (row["part"] << CODE_BITS)).tobytes()))
            if answers:
                chunk, cells = zip(*answers)
                yield pa.RecordBatch.from_pydict({"chunk": pa.array(chunk, pa.int64()), "cells": cells})

    def spell(table: pa.Table, answers: pa.Table) -> pa.Table:
        phrases, langs = Phrases(table), np.array(table.column("lang").to_pylist(), object)
        known = np.sort(np.frombuffer(b"".join(answers.column("cells").to_pylist()), np.uint64))
        text, mine = phrases.words.text_of(), sorted(set(langs))
        total = [int(phrases.words.counts()[langs == lang].sum()) for lang in mine]
        parts = [(np.zeros(len(mine), np.int64), mine, pa.array([""] * len(mine)), np.zeros(len(mine), np.int32), total)]
        for length in range(1, longest + 1) if len(known) else ():
            at, hashes = phrases.of_length(length)
            cells = hashes >> shift
            hit = known[np.minimum(np.searchsorted(known, cells), len(known) - 1)] == cells
            same, first, counts = np.unique(hashes[hit], return_index=True, return_counts=True)
            first = at[hit][first]
            part = (same >> shift >> np.uint64(CODE_BITS)).astype(np.int64)
            parts.append((part, langs[text[first]], phrases.spelled(first, length), np.full(len(first), length, np.int32), counts))
        part, *columns = (pa.concat_arrays([pa.array(c, t) for c in column]) for column, t in zip(zip(*parts), (pa.int64(), *COUNTED.types)))
        order = np.argsort(part.to_numpy(), kind="stable")
        part = part.to_numpy()[order]
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        return pa.table({"part": part[cuts[:-1]]} | {
            f.name: pa.ListArray.from_arrays(cuts.astype(np.int32), c.take(pa.array(order))) for f, c in zip(COUNTED, columns)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["part"]):
            flat = pa.table([table.column(c).combine_chunks().flatten() for c in COUNTED.names], schema=COUNTED)
            found = flat.group_by(COUNTED.names[:3]).aggregate([("count", "sum")]).select([0, 1, 2, 3]).rename_columns(COUNTED.names)
            kept = (found.column("words").to_numpy() == 0) | (found.column("count").to_numpy() >= least)
            yield from found.filter(pa.array(kept)).to_batches()

    packed = (chunked.sortWithinPartitions("chunk")
              .mapInArrow(send, "part long, chunk long, distinct long, steps binary, often binary, counts binary"))
    answers = packed.repartition("part").sortWithinPartitions("part").mapInArrow(survive, "chunk long, cells binary")
    found = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        spell, "part long, lang array<string>, phrase array<string>, words array<int>, count array<long>")
    return found.repartition("part").sortWithinPartitions("part").mapInArrow(add, "lang string, phrase string, words int, count long")


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, share: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``longest`` words.

    ``docs`` has ``text``, ``lang`` and, to spread the work, ``doc_id``; other columns are ignored. Texts (A-Z folded)
    end a piece at ``.,;:!?`` and line breaks; words are separated by spaces and tabs, and phrases stay inside a piece.
    Phrases must occur ``least`` times. With ``a`` occurrences of the phrase, ``l`` and ``r`` of the two
    parts of a cut and ``n`` words in the language, a cut scores floor(1000 a n / (l r)); the lowest cut counts, the first of
    equal ones. A phrase is dropped if a longer one holding it occurs at least ``share`` percent as often.
    Higher scores rank first, then frequent phrases, then their spelling in byte order.

    Null texts are empty and null languages are ``und``. Repeated rows count as often as they occur.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("doc_id").alias("key"))
    counted = materialize(count_phrases(texts, longest, least))
    total = counted.where("words = 0").select("lang", F.col("count").alias("n"))
    known = counted.where("words > 0")
    phrases = known.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("parts"))

    inner = F.explode(F.array(F.array_join(F.slice("parts", 1, F.col("words") - 1), " "), F.array_join(F.slice("parts", 2, F.col("words") - 1), " ")))
    longer = phrases.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))

    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.array_join(F.slice("parts", F.lit(1), F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice("parts", F.col("k") + 1, F.col("words") - F.col("k")), " ")))
    side = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    score = F.expr("(cast(a as decimal(18, 0)) * cast(1000 * n as decimal(19, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    best = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(total, "lang")
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return mine_phrases(spark.read.parquet(f"{base}/documents.parquet"))
