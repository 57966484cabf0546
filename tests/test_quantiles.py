import numpy as np
import pytest
from pyspark.sql import functions as F

from citylens.operators import quantiles
from citylens.operators.quantiles import exact_quantiles, exact_quantiles_multi, fit_scales, running_totals


def test_exact_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 4, 2000)
    vals = rng.normal(size=2000).round(1)
    rows = [(int(k), float(v)) for k, v in zip(keys, vals)]
    # odd rows: a hot key, nulls, NaN, a key with one value, a key with only nulls
    rows += [(9, float(v)) for v in rng.normal(size=500).round(2)]
    rows += [(1, None), (2, float("nan")), (7, 5.0), (8, None)]
    df = spark.createDataFrame(rows, "k long, v double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {r["k"]: r for r in exact_quantiles(df, "v", probs, keys=["k"]).collect()}
    for k in set(keys.tolist()) | {9, 7}:
        xs = np.array([v for kk, v in rows if kk == k and v is not None and not np.isnan(v)])
        expect = np.percentile(xs, [p * 100 for p in probs])
        assert got[k]["n"] == len(xs)
        assert np.allclose([got[k][f"q{int(round(p * 1000)):03d}"] for p in probs], expect)
    assert 8 not in got


def test_exact_quantiles_equal_spark_percentile(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 100]] + [(None,)], "v double")
    q = exact_quantiles(df, "v", [0.01, 0.5, 0.99], names=["lo", "med", "hi"]).first()
    assert (round(q["lo"], 6), q["med"], round(q["hi"], 6)) == (1.03, 2.5, 97.09)


def test_multi_columns(spark):
    df = spark.createDataFrame([(float(i), float(2 * i)) for i in range(11)], "a double, b double")
    q = exact_quantiles_multi(df, ["a", "b"], [0.5]).first()
    assert q["a_q500"] == 5.0 and q["b_q500"] == 10.0


def test_running_totals_across_partitions(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("x"), F.lit(1).alias("c"))
    r = running_totals(df, "x", ["c"], partitions=7).select("x", "_before_c", "_total_c").collect()
    assert all(row["_before_c"] == row["x"] - 1 and row["_total_c"] == 1000 for row in r)


@pytest.mark.parametrize("few", [100_000, 3])
def test_quantiles_of_wide_ranges(spark, few, monkeypatch):
    monkeypatch.setattr(quantiles, "FEW", few)
    monkeypatch.setattr(quantiles, "BINS", 16)
    rng = np.random.default_rng(1)
    cases = {"signs": np.append(rng.normal(size=700), [0.0, -0.0, 5e-324, -1e300, 1.7e308, -1.7e308]), "close": 1e6 + rng.random(900) / 1e6,
             "ties": rng.integers(0, 3, 500).astype(float), "endless": np.append(np.full(61, np.inf), np.arange(100.0)), None: np.array([2.0, 4.0])}
    df = spark.createDataFrame([(k, float(v)) for k, values in cases.items() for v in values], "k string, v double")
    probs = [0.0, 0.013, 0.5, 0.85, 1.0]
    for r in exact_quantiles(df, "v", probs, keys=["k"]).collect():
        at = np.sort(cases[r["k"]])
        want = [at[int(h)] + ((at[int(np.ceil(h))] - at[int(h)]) * (h % 1) if at[int(np.ceil(h))] != at[int(h)] else 0) for h in (len(at) - 1) * np.array(probs)]
        assert r["n"] == len(at) and np.allclose([r[f"q{int(round(p * 1000)):03d}"] for p in probs], want, rtol=1e-13)


def test_one_fit_equals_filling_clipping_and_scaling_in_turn(spark):
    rng = np.random.default_rng(4)
    columns = {"skewed": rng.exponential(9, 401), "few": rng.integers(0, 4, 401).astype(float), "mostly_null": rng.normal(size=401), "full": rng.normal(size=401)}
    missing = {"skewed": 0.2, "few": 0.3, "mostly_null": 0.97, "full": 0}
    rows = {c: [None if rng.random() < missing[c] else float(x) for x in v] for c, v in columns.items()} | {"empty": [None] * 401}
    df = spark.createDataFrame(list(zip(*rows.values())), ", ".join(f"{c} double" for c in rows))
    got = fit_scales(df, list(rows))
    assert got.pop("empty") == (0.0,) * 6
    for c, fit in got.items():
        raw = np.array([np.nan if x is None else x for x in rows[c]])
        filled = np.where(np.isnan(raw), np.nanmedian(raw), raw)
        low, high = np.percentile(filled, [1, 99])
        assert np.allclose(fit, [np.nanmedian(raw), low, high, *np.percentile(np.clip(filled, low, high), [25, 50, 75])])


def test_running_totals_restart_at_each_key(spark):
    rows = [(k, x, x % 3) for k in ("a", None, "b") for x in range(50)]
    df = spark.createDataFrame(rows, "k string, x long, c long")
    for r in running_totals(df, "x", ["c"], ["k"], partitions=4).collect():
        assert r["_before_c"] == sum(x % 3 for x in range(r["x"])) and r["_total_c"] == sum(x % 3 for x in range(50))
