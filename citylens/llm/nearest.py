"""Nearest neighbours by inner product: products of quantised blocks, then exact scores for what survives."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.text import pieces

#: Parts into which the vectors are dealt, and queries that one task holds at most (about).
PARTS, QUERIES = 16, 1 << 16
#: Vectors in a block; a pair of blocks is one matrix product.
BLOCK_QUERIES, BLOCK_VECTORS = 1024, 4096
#: Pairs scored exactly at a time.
RESCORED = 1 << 16
#: Id of a place that no vector has taken yet.
NONE = np.iinfo(np.int64).max


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes, scale, error, norm): v = scale * code + r with |code| <= 127, where r has norm ``error`` at most."""
    scale = np.abs(vectors).max(1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    rest = vectors - codes * scale[:, None]
    return codes, scale, np.sqrt((rest ** 2).sum(1)), np.sqrt((vectors ** 2).sum(1))


def survivors(queries: tuple, vectors: tuple, own: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of quantised blocks that may be among a query's ``k`` nearest.

    The codes' products are exact integers. With q = a + r and v = b + s, the
    true product differs from a.b by at most |q||s| + |r||v| + |r||s|. A pair is
    dropped only if its highest possible score is below ``k`` lowest possible ones,
    or below ``known``, the query's k-th best score so far.
    """
    (qc, qs, qe, qn), (vc, vs, ve, vn) = queries, vectors
    about = (qc.astype(np.float32) @ vc.astype(np.float32).T).astype(np.float64) * qs[:, None] * vs
    slack = (qn[:, None] * ve + qe[:, None] * vn + qe[:, None] * ve) * (1 + 1e-9) + 1e-12 * qn[:, None] * vn
    about[own] = -np.inf
    if len(vs) > k and np.isneginf(known).any():
        known = np.maximum(known, np.partition(about - slack, -k, axis=1)[:, -k])
    about += slack
    return np.nonzero((about >= known[:, None]) & ~own)


class Nearest:
    """The ``k`` best vectors so far for each of a set of queries, kept while blocks of vectors pass by."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.score, self.found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), NONE)
        self.blocks = [(a, quantise(vectors[a:a + BLOCK_QUERIES].astype(np.float64))) for a in range(0, len(ids), BLOCK_QUERIES)]

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with a block of vectors; of equal ones only the smallest ids can matter."""
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, same))
        group = same[order]
        some = np.sort(order[np.arange(len(order)) - np.searchsorted(group, group) <= self.k])
        ids, vectors = ids[some], vectors[some].astype(np.float64)
        codes = quantise(vectors)
        for at, block in self.blocks:
            here = slice(at, at + BLOCK_QUERIES)
            a, b = survivors(block, codes, self.ids[here, None] == ids, self.k, self.score[here, -1])
            if len(a):
                self._keep(at, a, ids[b], np.concatenate([(self.vectors[at + a[i:i + RESCORED]].astype(np.float64) * vectors[b[i:i + RESCORED]]).sum(1)
                                                          for i in range(0, len(a), RESCORED)]))

    def _keep(self, at: int, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        changed = np.unique(query)
        query = np.concatenate([query, np.repeat(changed, self.k)])
        ids = np.concatenate([ids, self.found[at + changed].ravel()])
        score = np.concatenate([score, self.score[at + changed].ravel()])
        order = np.lexsort((ids, -score, query))
        best = order[np.searchsorted(query[order], changed)[:, None] + np.arange(self.k)]
        self.score[at + changed], self.found[at + changed] = score[best], ids[best]

    def rows(self) -> Iterator[pa.RecordBatch]:
        """(query_id, near): each query's best as pairs of negated score and id."""
        for a in range(0, len(self.ids), BLOCK_QUERIES):
            found, score = self.found[a:a + BLOCK_QUERIES], self.score[a:a + BLOCK_QUERIES]
            real = ~np.isneginf(score)
            near = pa.StructArray.from_arrays([pa.array(-score[real]), pa.array(found[real])], names=["far", "vec_id"])
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[a:a + BLOCK_QUERIES]), pa.ListArray.from_arrays(np.append(0, np.cumsum(real.sum(1))).astype(np.int32), near)],
                                             names=["query_id", "near"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row, the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers);
    ``is_query`` chooses the queries among its rows. Scores are inner products
    in double precision, nearest first, ties to the smaller id; a query with
    fewer candidates gets all of them.

    Vectors are dealt into a fixed number of parts, and each part receives the queries
    once, so what is shuffled grows with the input and not with the number of pairs. (Beyond
    ``QUERIES`` queries each further set of them meets the vectors in tasks of its own.)
    There the vectors stream past the queries in int8 matrix products. Pairs that the quantisation
    error cannot rule out are scored again on the original vectors. A ranking of
    each part's best gives the result, so the answer is exact.

    Null or zero vectors and those that hold nulls, NaN or infinities take no
    part, nor do rows without an id. Vectors are compared with those of their
    own length.
    """
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    clean = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{kind}>").alias("embedding"),
                            F.coalesce(is_query, F.lit(False)).alias("is_query"))
             .where("vec_id is not null and size(embedding) > 0")
             .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
             .withColumn("length", F.size("embedding")))
    sets = clean.where("is_query").count() // QUERIES + 1
    dealt = F.xxhash64("vec_id")

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = clean.where("is_query").select("length", F.pmod(dealt, F.lit(sets)).cast("int").alias("set"), everywhere(PARTS).alias("part"), F.lit(0).alias("role"), "vec_id", "embedding")
    others = clean.select("length", everywhere(sets).alias("set"), F.pmod(dealt, F.lit(PARTS)).cast("int").alias("part"), F.lit(1).alias("role"), "vec_id", "embedding")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (length, _, _), cell in groupby(pieces(batches, ["length", "set", "part"]), itemgetter(0)):
            held, nearest = [], None
            for (role,), rows in pieces((rows for _, rows in cell), ["role"]):
                ids, data = rows.column("vec_id").to_numpy(), rows.column("embedding").flatten().to_numpy().reshape(-1, length)
                if role == 0:
                    held.append((ids, data))
                elif held:
                    nearest = nearest or Nearest(*map(np.concatenate, zip(*held)), k)
                    for a in range(0, len(ids), BLOCK_VECTORS):
                        nearest.meet(ids[a:a + BLOCK_VECTORS], data[a:a + BLOCK_VECTORS])
            if nearest:
                yield from nearest.rows()

    found = (queries.unionByName(others).repartition("length", "set", "part").sortWithinPartitions("length", "set", "part", "role")
             .mapInArrow(compare, "query_id long, near array<struct<far: double, vec_id: long>>"))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return (best.select("query_id", F.posexplode("near").alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.far")).alias("score")))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other vectors of every embedding whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
