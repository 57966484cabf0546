import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from citylens.plans.safety import _roc_points


def frame(spark, X, y, w=None):
    rows = [(float(yy), float(ww), *map(float, xx)) for xx, yy, ww in zip(X, y, w if w is not None else np.ones(len(y)))]
    cols = [f"x{i}" for i in range(X.shape[1])]
    df = spark.createDataFrame(rows, ", ".join(["label double", "w double"] + [f"{c} double" for c in cols]))
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df)


def test_roc_auc_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    score = rng.integers(0, 30, 500).astype(float)
    actual = (rng.uniform(size=500) < score / 40).astype(int)
    df = spark.createDataFrame([(float(s), int(a)) for s, a in zip(score, actual)], "score double, actual int")
    pts = {r["score"]: r for r in _roc_points(df).collect()}
    P, N = actual.sum(), (1 - actual).sum()
    xs, ys = [0.0], [0.0]
    for t in sorted(set(score), reverse=True):
        tp = ((score >= t) & (actual == 1)).sum()
        fp = ((score >= t) & (actual == 0)).sum()
        assert pts[t]["tp"] == tp and pts[t]["fp"] == fp
        xs.append(fp / N)
        ys.append(tp / P)
    auc = np.trapezoid(ys, xs)
    got = sum((r["fp"] - r["fp0"]) / N * (r["tp"] + r["tp0"]) / (2 * P) for r in pts.values())
    assert got == pytest.approx(auc)
