"""Count the tokens of every document in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.storage import folder
from citylens.session import materialize

BLOCK_BYTES = 16 << 20


def count_tokens(spark: SparkSession, source: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, start, tokens, ended) for every document in the files of folder ``source``.

    A file is a run of little-endian unsigned token numbers of ``width`` bytes
    (2 or 4), in which ``separator`` ends each document. ``start`` is the
    position of a document's first token and ``tokens`` its length without the
    separator. What follows a file's last separator is a document that is not ``ended``.

    Tasks search blocks of fixed size, wherever documents begin. A running sum
    and a running maximum over the blocks' summaries then tell each block how many
    documents came before it and where the one it continues began.

    Two separators in a row enclose an empty document; empty files and bytes
    short of a whole token at the end of a file hold nothing. Names that start with "." or "_" are skipped.
    """
    system, path = folder(source)
    files = [(f.base_name, f.size // width) for f in system.get_file_info(fs.FileSelector(path))
             if f.is_file and f.base_name[0] not in "._" and f.size >= width]
    step = max(1, block_bytes // width)
    kind = np.dtype(f"<u{width}")
    blocks = (spark.createDataFrame(files, "file string, total long")
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / F.lit(step))))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = folder(source)
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * step
                with system.open_input_file(f"{path}/{row['file']}") as file:
                    file.seek(first * width)
                    ids = np.frombuffer(file.read(min(step, row["total"] - first) * width), kind)
                ends = np.flatnonzero(ids == separator) + first
                last = int(ends[-1]) if len(ends) else None
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in (
                    (row["file"], pa.string()), (row["total"], pa.int64()), (row["block"], pa.int64()), (len(ends), pa.int64()), (last, pa.int64()),
                    (ends.astype(np.int64).tobytes(), pa.binary()))], names=["file", "total", "block", "found", "last", "ends"])

    found = materialize(blocks.repartition("file", "block").mapInArrow(
        search, "file string, total long, block long, found long, last long, ends binary"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "block", F.coalesce(F.sum("found").over(before), F.lit(0)).alias("documents"),
                           F.coalesce(F.max("last").over(before), F.lit(-1)).alias("begun"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends, total = np.frombuffer(row["ends"], np.int64), row["total"]
                ended = np.ones(len(ends), bool)
                if (row["block"] + 1) * step >= total and (ends[-1] if len(ends) else row["begun"]) < total - 1:
                    ends, ended = np.append(ends, total), np.append(ended, False)
                starts = np.concatenate([[row["begun"]], ends])[:len(ends)] + 1
                if len(ends):
                    yield pa.RecordBatch.from_pydict({"file": pa.array([row["file"]] * len(ends)), "document": row["documents"] + np.arange(len(ends)),
                                                      "start": starts, "tokens": ends - starts, "ended": ended})

    return found.join(carried, ["file", "block"]).select("file", "total", "block", "documents", "begun", "ends").mapInArrow(
        measure, "file string, document long, start long, tokens long, ended boolean")
