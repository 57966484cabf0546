"""Assign records to weighted shards so that few move when the number of shards changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 16
#: Parts of a shard that are numbered side by side.
PARTS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) on which ``key`` scores highest.

    Each shard draws a number from the key alone and scores it by its weight, so a
    key's choice among the old shards never depends on a new one: it stays or
    moves to the new shard. A shard's share of keys follows its weight; shards
    of weight 0 get none. Null keys share one shard.
    """
    shards = F.array(*[F.struct(F.lit(float(w)).alias("weight"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0])
    unit = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    scored = F.transform(shards, lambda s: F.struct((s["weight"] / -F.log(unit(s["shard"]))).alias("score"), s["shard"].alias("shard")))
    return F.array_max(scored)["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``docs`` (``doc_id``).

    ``slot`` counts a shard's rows from 0 without gaps, in an order that is
    random to the content but the same in every run. A shard is numbered in
    parts: small counts per part give each part's first slot, so no task sorts
    a whole shard. Rows that share a key share a shard and take slots beside
    each other; columns named ``shard`` or ``slot`` are replaced.
    """
    placed = docs.drop("shard", "slot").withColumn("shard", rendezvous_shard(F.col("doc_id"), weights))
    placed = placed.withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows")).select(
        "shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    inside = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id"))
    return (placed.withColumn("_at", inside).join(F.broadcast(firsts), ["shard", "_part"])
            .withColumn("slot", F.col("_first") + F.col("_at") - 1).select(*[f"`{c}`" for c in placed.columns if c != "_part"], "slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard of 16, its slot there, and the shard it would have if a seventeenth were added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{base}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                                      rendezvous_shard(F.col("doc_id"), (1.0,) * (SHARDS + 1)).alias("grown_shard"))
