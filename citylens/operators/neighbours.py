"""Exact k nearest neighbours in a few dimensions without comparing all pairs.

Points are put on a grid whose cell side ``h`` is sized so that a block of
3^d cells holds about ``k`` points on average. A query looks at the cells
within ``r`` cells of its own; any point outside that block is farther than
``r * h``, so when the query's k-th candidate distance is at most ``r * h``
the answer is exact. Unresolved queries retry with a wider block; each round
joins only those queries with the cells they need (an equi-join on the cell
key), so work follows local density instead of the number of points squared.
The few queries still unresolved after ``grid_rounds`` (points in sparse
regions) are compared with every point in NumPy blocks. Ties are broken by the
smaller id.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.session import materialize


def _offsets(d: int, r: int) -> list[list[int]]:
    return [list(o) for o in itertools.product(range(-r, r + 1), repeat=d)]


def grid_knn(points: DataFrame, id_col: str, features: Sequence[str], k: int, value_col: str,
             grid_rounds: int = 2) -> DataFrame:
    """``(id, nb_id, dist, nb_value)``: each point's k nearest other points (ties: smaller id)."""
    feats = list(features)
    d = len(feats)
    st = points.agg(F.count(F.lit(1)).alias("n"), *[F.min(c).alias(f"lo{i}") for i, c in enumerate(feats)],
                    *[F.max(c).alias(f"hi{i}") for i, c in enumerate(feats)]).first()
    n = st["n"]
    spans = [max((st[f"hi{i}"] or 0.0) - (st[f"lo{i}"] or 0.0), 1e-9) for i in range(d)]
    volume = math.prod(spans)
    # a 3^d block around a query holds about k + 1 points when points are spread evenly
    h = max((volume * (k + 1) / max(n, 1)) ** (1.0 / d) / 3.0, 1e-9)
    cell = F.array(*[F.floor(F.col(f"p{i}") / F.lit(h)).cast("long") for i in range(d)])
    pts = materialize(points.select(F.col(id_col).alias("pid"), F.col(value_col).alias("pval"),
                                    *[F.col(c).alias(f"p{i}") for i, c in enumerate(feats)]).withColumn("cell", cell))
    queries = pts.select(F.col("pid").alias("qid"), *[F.col(f"p{i}").alias(f"q{i}") for i in range(d)],
                         F.col("cell").alias("qcell"))
    found = []
    for r in range(1, grid_rounds + 1):
        off = F.array(*[F.array(*[F.lit(x) for x in o]) for o in _offsets(d, r)])
        probes = queries.select("*", F.explode(off).alias("o")).withColumn(
            "cell", F.zip_with("qcell", "o", lambda a, b: a + b)).drop("o")
        dist = F.sqrt(sum((F.col(f"q{i}") - F.col(f"p{i}")) ** 2 for i in range(d)))
        cand = probes.join(pts, "cell").where(F.col("pid") != F.col("qid")).select(
            "qid", "pid", dist.alias("dist"), "pval")
        w = Window.partitionBy("qid").orderBy("dist", "pid")
        best = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
        stats = best.groupBy("qid").agg(F.count(F.lit(1)).alias("m"), F.max("dist").alias("kth"))
        ok = stats.where((F.col("kth") <= r * h) & (F.col("m") >= min(k, n - 1))).select("qid")
        res = materialize(best.join(ok, "qid", "left_semi").drop("_r"))
        found.append(res)
        queries = materialize(queries.join(res.select("qid").distinct(), "qid", "left_anti"))
        if queries.limit(1).count() == 0:
            break
    else:
        # the few queries left in sparse regions are compared with every point, block by block
        found.append(_against_all(queries, pts, d, k))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select(F.col("qid").alias(id_col), F.col("pid").alias("nb_id"), "dist", F.col("pval").alias("nb_value"))


def _against_all(queries: DataFrame, pts: DataFrame, d: int, k: int, block_size: int = 5000) -> DataFrame:
    import numpy as np
    import pandas as pd
    n = pts.count()
    blocks = max(1, math.ceil(n / block_size))
    q = queries.select("qid", *[f"q{i}" for i in range(d)]).withColumn(
        "_pair", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    p = pts.select("pid", "pval", *[f"p{i}" for i in range(d)]).withColumn(
        "_pair", F.pmod(F.xxhash64("pid"), F.lit(blocks)).cast("int"))

    def reduce_block(qd: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        if qd.empty or pdf.empty:
            return pd.DataFrame({"qid": pd.Series([], dtype="int64"), "pid": pd.Series([], dtype="int64"),
                                 "dist": pd.Series([], dtype=float), "pval": pd.Series([], dtype=float)})
        qa = qd[[f"q{i}" for i in range(d)]].to_numpy(float)
        pa = pdf[[f"p{i}" for i in range(d)]].to_numpy(float)
        pid = pdf["pid"].to_numpy()
        dist = np.sqrt(((qa[:, None, :] - pa[None, :, :]) ** 2).sum(axis=2))
        dist[qd["qid"].to_numpy()[:, None] == pid[None, :]] = np.inf
        order = np.lexsort((np.broadcast_to(pid, dist.shape), dist), axis=1)[:, :k]
        rows = np.repeat(np.arange(len(qd)), order.shape[1])
        out = pd.DataFrame({"qid": qd["qid"].to_numpy()[rows], "pid": pid[order.ravel()],
                            "dist": dist[rows, order.ravel()], "pval": pdf["pval"].to_numpy(float)[order.ravel()]})
        return out[np.isfinite(out["dist"])]

    cand = materialize(q.groupBy("_pair").cogroup(p.groupBy("_pair")).applyInPandas(
        reduce_block, "qid long, pid long, dist double, pval double"))
    w = Window.partitionBy("qid").orderBy("dist", "pid")
    return cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
