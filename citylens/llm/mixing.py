"""Mix sources to target weights by choosing how often each document is repeated."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylens.llm.text import groups, mix
from citylens.session import materialize

#: A document enters the mix at most so many times.
MOST_COPIES = 3
#: Documents rounded in one step, about.
GROUP = 4096


def word_count(text: str) -> Column:
    """How many words a text has: runs of characters other than ASCII spaces; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame) -> DataFrame:
    """(source, number, rows, source_size, target) from ``totals`` (source, size, rows), one row a source; the target is in words.

    Sources in order of code points, null last, weigh 1, 2, 3, 1, ... and share
    the total size. None gets more than ``MOST_COPIES`` times its own size; what
    is above goes to the others by weight until nobody is above. In the order of
    size for weight, the sources at their limit come first, so running sums
    find the one level that all others reach.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    full = (totals.withColumnRenamed("size", "source_size").withColumn("number", (F.row_number().over(order) - 1).cast("long"))
            .withColumn("weight", F.col("number") % 3 + 1))
    ranked = full.withColumns({"limit": F.lit(MOST_COPIES) * F.col("source_size")}).withColumn("ratio", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy()
    below = Window.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(below), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0)))
    open_level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return (ranked.withColumn("level", level).withColumn("common", open_level)
            .select("source", "number", "rows", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("common")).alias("target")))


def pivotal(part: np.ndarray, size: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, int]:
    """Round the fractions ``part`` to 0 or 1, moving words between pairs; returns the fractions and the index of the one left open.

    A pair moves as many words one way or the other as make one of the two
    whole. The odds keep each fraction's expected value, and the sum of
    ``part * size`` never changes. The open one of each pair meets the open one
    of the next, so a level halves the documents still open.
    """
    part = part.copy()
    live = np.flatnonzero((part > 0) & (part < 1))
    level = 0
    while len(live) > 1:
        a, b = live[:len(live) // 2 * 2:2], live[1::2]
        pa_, pb, sa, sb = part[a], part[b], size[a], size[b]
        up, down = np.minimum((1 - pa_) * sa, pb * sb), np.minimum(pa_ * sa, (1 - pb) * sb)
        draw = (mix(seed[a] ^ mix(seed[b] + np.uint64(level))) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        rise = draw * (up + down) < down
        full_a = np.where(rise, (1 - pa_) * sa <= pb * sb, pa_ * sa <= (1 - pb) * sb)
        moved = np.where(rise, up, -down)
        part[a] = np.where(full_a, rise, pa_ + moved / sa)
        part[b] = np.where(full_a, pb - moved / sb, ~rise)
        rest = np.where(full_a, b, a)
        live = np.concatenate([rest, live[len(live) // 2 * 2:]])
        live = live[(part[live] > 1e-12) & (part[live] < 1 - 1e-12)]
        level += 1
    return part, int(live[0]) if len(live) else -1


def settle(part: np.ndarray, rounded: np.ndarray, size: np.ndarray, last: int) -> np.ndarray:
    """Round the fraction ``last`` that was left open, and make up for it with smaller documents.

    From the largest on, a document that had a fraction in ``part`` is switched
    if that brings the words taken closer to the target, but not past it.
    """
    out = np.rint(rounded)
    gap = (rounded[last] - out[last]) * size[last]
    change = size * (1 - 2 * out)
    able = np.flatnonzero((part > 0) & (part < 1) & (change * gap > 0) & (np.abs(change) <= abs(gap)))
    for n in able[np.argsort(-size[able], kind="stable")]:
        if abs(change[n]) <= abs(gap):
            out[n], gap = 1 - out[n], gap - change[n]
    return out


def round_groups(rows: DataFrame) -> DataFrame:
    """Add ``extra`` to ``rows`` (home, group, groups, draw, part, size): 1 or 0, or the fraction of the one left open in its group.

    Where a source has one group only (``groups``), none is left open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["group"]):
            part, size, draw = (table.column(c).to_numpy() for c in ("part", "size", "draw"))
            size = size.astype(np.float64)
            rounded, still_open = pivotal(part, size, draw.view(np.uint64))
            extra = np.rint(rounded)
            if still_open >= 0:
                if table.column("groups")[0].as_py() == 1:
                    extra = settle(part, rounded, size, still_open)
                else:
                    extra[still_open] = rounded[still_open]
            yield from table.append_column("extra", pa.array(extra)).to_batches()

    schema = T.StructType([*rows.schema.fields, T.StructField("extra", T.DoubleType())])
    return rows.repartition("group").sortWithinPartitions("group", "size", "draw").mapInArrow(run, schema)


def mix_sources(docs: DataFrame) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 to 3) to ``docs`` (``doc_id``, ``source``, ``text`` or ``size``).

    Every document of a source is wanted target / source_size times. The whole
    part is certain. The fractions are rounded by the pivotal method, which
    moves words between documents of a source and keeps their sum. Groups of
    documents are rounded side by side and leave one open document each at most;
    these are grouped again, until a source has a single group. What its last open
    document adds or lacks is made up for by smaller ones. The draws depend on
    ids and sizes only, so reruns agree.

    Only ids, sources and sizes are rounded. Each group's decisions come back as
    one array in the order of size and draw, in which the documents find theirs.

    Null texts have size 0, and documents of size 0 are never taken. Rows
    without a source form a source. A given ``size`` is used as it is; the other
    added columns replace those of their name, and all others are kept.
    """
    size = (F.col("size") if "size" in docs.columns else word_count("text")).cast("long")
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    draw = F.xxhash64("doc_id", "size")
    narrow = materialize(docs.select("doc_id", "source", size.alias("size")).select("source", "size", draw.alias("draw")))
    targets = materialize(source_targets(narrow.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
                          .withColumnRenamed("source", "_source"))

    def planned(rows: DataFrame) -> DataFrame:
        times = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
        count = F.ceil(F.col("rows") / GROUP)
        return rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumns({
            "whole": F.floor(times).cast("int"), "part": times - F.floor(times), "groups": count,
            "home": F.shiftleft("number", 32) + F.pmod("draw", count)})

    is_open = (F.col("extra") > 0) & (F.col("extra") < 1)
    first = materialize(round_groups(planned(narrow).select("home", F.col("home").alias("group"), "groups", "draw", "part", "size")))
    level, late = first.where(is_open), []
    while not level.isEmpty():
        source, within = F.shiftright("group", 32), F.col("group").bitwiseAND((1 << 32) - 1)
        level = level.select("home", (F.shiftleft(source, 32) + F.floor(within / GROUP)).alias("group"),
                             F.ceil(F.col("groups") / GROUP).alias("groups"), "draw", F.col("extra").alias("part"), "size")
        level = materialize(round_groups(level))
        late.append(level.where(~is_open).select("home", F.col("extra").alias("late")))
        level = level.where(is_open)
    in_order = F.sort_array(F.collect_list(F.struct("size", "draw", "extra")))["extra"]
    decided = first.groupBy("home").agg(in_order.alias("taken"))
    decided = decided.join(reduce(DataFrame.unionByName, late), "home", "left") if late else decided.withColumn("late", F.lit(0.0))

    place = F.row_number().over(Window.partitionBy("home").orderBy("size", "draw"))
    whole_rows = docs.select("doc_id", "source", size.alias("size"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    placed = planned(whole_rows.withColumn("draw", draw)).withColumn("place", place).join(decided, "home")
    extra = F.element_at("taken", F.col("place"))
    copies = F.col("whole") + F.when((extra > 0) & (extra < 1), F.col("late")).otherwise(extra).cast("int")
    return placed.select("row.*", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's share in a mix of all sources: its words, its source's target and the words taken from it."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
