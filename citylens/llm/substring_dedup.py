"""Remove passages that an earlier document already holds word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.repeats import Repeats, count_repeats
from citylens.llm.text import Words, groups, rolling, split_words, whole_windows, word_hashes

#: Bytes of text that one task cleans at a time.
CHUNK_BYTES = 8 << 20
#: Windows compared in one group of the exact pass, about.
BUCKET_ROWS = 1 << 19
#: One in so many half-windows is counted in the sketch; the choice depends on their words alone.
SAMPLED = 4
NO_ID = np.iinfo(np.int64).max


def _ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy().astype(np.int64)


def _half_windows(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    halves = rolling(hashes, max(1, length // 2))
    return halves, (halves & np.uint64(SAMPLED - 1)) == 0


def remove_repeated_windows(docs: DataFrame, length: int = 50) -> DataFrame:
    """Drop each word covered by a window that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. A
    window is ``length`` consecutive words of one document, compared as
    written. Windows are judged on the input, whatever is removed elsewhere.
    Returns ``doc_id``, ``n_words``, ``removed`` (word ranges ``start`` to
    ``end``, end excluded) and ``text`` (kept words joined by one space).

    1. A count-min sketch, merged from one sketch for each batch, counts
       half-windows. A window is no more frequent than any half-window in it,
       so one half-window that is certainly single rules it out.
    2. Windows that may be repeated are grouped exactly. Each chunk of
       documents sends the smallest document of each window, and hears back
       only where another chunk has a smaller one; a passage found in a third
       of all documents so sends one row for each chunk.

    Null texts have no words. Rows that share an id never remove each other's
    words; rows without an id count as later than all others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    words_about = size // 6
    chunks = max(1, size // CHUNK_BYTES)
    bucket_shift = np.uint64(64 - max(1, int(words_about // BUCKET_ROWS).bit_length()))

    def sampled_halves(batch: pa.RecordBatch) -> np.ndarray:
        words = split_words(batch.column(0))
        halves, chosen = _half_windows(word_hashes(words), length)
        return halves[chosen]

    sketch = count_repeats(docs.select("text"), sampled_halves, words_about // SAMPLED).broadcast(docs.sparkSession)

    def candidates(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Words, then position, hash and document id of the windows that may be repeated."""
        words = split_words(table.column("text"))
        hashes = word_hashes(words)
        halves, chosen = _half_windows(hashes, length)
        single = chosen.copy()
        single[chosen] = ~Repeats(*sketch.value).repeated(halves[chosen])
        before = np.concatenate([[0], np.cumsum(single)])
        at = whole_windows(words, length)
        at = at[before[at + length - max(1, length // 2) + 1] == before[at]]
        return words, at, rolling(hashes, length)[at], _ids(table.column("doc_id"))[words.text_of()[at]]

    def smallest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        head = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        return keys[head], ids[head]

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["chunk"]):
            _, _, keys, ids = candidates(table)
            keys, ids = smallest(keys, ids)
            bucket = (keys >> bucket_shift).astype(np.int64)
            cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(keys)]
            if len(keys):
                yield pa.RecordBatch.from_pydict({
                    "bucket": bucket[cuts[:-1]], "chunk": np.full(len(cuts) - 1, table.column("chunk")[0].as_py()),
                    "keys": [keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
                    "ids": [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["bucket"]):
            parts = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
            keys, chunk = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64)
            known, least = smallest(keys, ids)
            least = least[np.searchsorted(known, keys)]
            late = np.flatnonzero(least < ids)
            cuts = np.searchsorted(chunk[late], np.arange(len(parts) + 1))
            told = np.flatnonzero(np.diff(cuts))
            if len(told):
                yield pa.RecordBatch.from_pydict({
                    "chunk": table.column("chunk").to_numpy()[told],
                    "keys": [keys[late[cuts[i]:cuts[i + 1]]].tobytes() for i in told],
                    "ids": [least[late[cuts[i]:cuts[i + 1]]].tobytes() for i in told]})

    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string"
    arrow = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                       ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("text", pa.string())])

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, at, keys, ids = candidates(table)
        theirs = [np.frombuffer(b"".join(answers.column(c).to_pylist()), t) for c, t in (("keys", np.uint64), ("ids", np.int64))]
        known, least = smallest(np.concatenate([keys, theirs[0]]), np.concatenate([ids, theirs[1]]))
        late = at[least[np.searchsorted(known, keys)] < ids] if len(keys) else at
        covered = np.zeros(len(words.start) + 1, np.int64)
        covered[late] += 1
        covered = np.cumsum(covered)
        covered[length:] -= covered[:-length].copy()
        gone = covered[:-1] > 0
        edge = np.diff(gone.astype(np.int8), prepend=0)
        edge[words.first[:-1][words.counts() > 0]] = gone[words.first[:-1][words.counts() > 0]]
        begins = np.flatnonzero((edge == 1) & gone)
        last = np.append(~gone[1:], True)[:len(gone)]
        last[words.first[1:][words.counts() > 0] - 1] = True
        ends = np.flatnonzero(gone & last) + 1
        cut = np.searchsorted(begins, words.first)
        data, rows = words.data.tobytes(), []
        bound = np.append(words.start, len(data))[words.first].tolist()
        for d, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            kept = data[bound[d]:bound[d + 1]].split()
            spans = [{"start": s - a, "end": e - a} for s, e in zip(begins[cut[d]:cut[d + 1]].tolist(), ends[cut[d]:cut[d + 1]].tolist())]
            for span in reversed(spans):
                del kept[span["start"]:span["end"]]
            rows.append((b - a, spans, b" ".join(kept).decode()))
        counts, spans, texts = zip(*rows)
        return pa.Table.from_arrays([table.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, arrow.field("removed").type),
                                     pa.array(texts, pa.string())], schema=arrow)

    chunked = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))).repartition("chunk")
    answers = (chunked.sortWithinPartitions("chunk").mapInArrow(propose, "bucket long, chunk long, keys binary, ids binary")
               .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(answer, "chunk long, keys binary, ids binary"))
    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(clean, schema)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's word counts and the digest of its text without repeated 50-word passages."""
    cleaned = remove_repeated_windows(spark.read.parquet(f"{base}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
