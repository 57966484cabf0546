"""Exact, linearly interpolated quantiles and running totals that never gather a group in one task.

Spark's ``percentile`` aggregate is exact but merges each group's
value-to-count map in a single task, so a hot group with many distinct values
(continuous measures such as kilograms of CO2) would have to fit in one
executor. Quantiles are selected by counting instead:

1. one pass counts values in bins of equal relative width; running sums over the
   bins tell in which one each wanted rank lies;
2. a second pass counts the distinct values of just those bins. Bins that still hold very many
   values are first cut into narrower ones, which takes a pass for each factor of ``BINS``.

Only counts are shuffled, never the rows. The result equals ``percentile(value, q)``
(and NumPy's ``linear`` method). Ranks of all values, which some jobs need,
come from ``running_totals``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylens.session import materialize

#: Bins of each e-fold in the first pass, parts into which a full bin is cut, and values of a bin that are counted one by one.
FOLD_BINS, BINS, FEW = 200, 4096, 100_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _local_running_sums(key_names: list[str], sum_cols: list[str]):
    """Per-partition running sums, restarted at each key, carried across batches."""
    def run(batches):
        pid = TaskContext.get().partitionId()
        carry_key, carry = None, [0] * len(sum_cols)
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key_names].astype(object).where(pdf[key_names].notna(), None)
            first = tuple(keys.iloc[0])
            new = np.append(first != carry_key, (keys.iloc[1:].to_numpy() != keys.iloc[:-1].to_numpy()).any(1))
            run = np.cumsum(new)
            starts = np.flatnonzero(new)
            before = []
            for j, c in enumerate(sum_cols):
                total = np.append(0, np.cumsum(pdf[c].fillna(0).to_numpy(np.int64)))
                # what to take off: nothing for the run that goes on from the last batch, which also brings its total so far
                base = np.append(-carry[j], total[starts])[run]
                before.append(total[:-1] - base)
                carry[j] = int(total[-1] - base[-1])
            carry_key = tuple(keys.iloc[-1])
            out = pdf.copy()
            out["_pid"] = pid
            for j, c in enumerate(sum_cols):
                out[f"_before_{c}"] = pd.Series(before[j], index=pdf.index, dtype="int64")
            yield out
    return run


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], keys: Sequence[str] = (),
                   partitions: int | None = None) -> DataFrame:
    """Exclusive running sums of integer ``sum_cols`` in ``order_col`` order, per key.

    ``df`` should hold one row per ``(keys, order_col)`` (for example value
    counts). Rows are range-partitioned on ``(keys, order_col)`` so a hot key
    spans many partitions; each partition computes local running sums, and a
    small table of per-partition totals supplies the offsets. The local
    result is checkpointed to the shared folder, which cuts the plan for
    callers that chain several quantile steps. Adds
    ``_before_<col>`` (sum over rows strictly earlier within the key) and
    ``_total_<col>`` (the key's total) for each column; no step gathers a key
    or the whole input in one task.
    """
    keys, sum_cols = list(keys), list(sum_cols)
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *keys, order_col).sortWithinPartitions(*keys, order_col)
    out_schema = T.StructType(ranged.schema.fields + [T.StructField("_pid", T.IntegerType())] +
                              [T.StructField(f"_before_{c}", T.LongType()) for c in sum_cols])
    # stored once: the totals, offsets and final join all read it
    local = materialize(ranged.mapInPandas(_local_running_sums(keys, sum_cols), out_schema))
    totals = local.groupBy("_pid", *keys).agg(*[F.sum(c).alias(f"_part_{c}") for c in sum_cols])
    w = Window.partitionBy(*keys).orderBy("_pid") if keys else Window.orderBy("_pid")
    for c in sum_cols:
        totals = totals.withColumn(f"_off_{c}", F.sum(f"_part_{c}").over(w) - F.col(f"_part_{c}"))
    key_totals = totals.groupBy(*keys).agg(*[F.sum(f"_part_{c}").alias(f"_total_{c}") for c in sum_cols])
    offsets = totals.select("_pid", *keys, *[f"_off_{c}" for c in sum_cols])
    ranked = _null_safe_join(local, offsets, ["_pid", *keys])
    ranked = _null_safe_join(ranked, key_totals, keys)
    for c in sum_cols:
        ranked = ranked.withColumn(f"_before_{c}", F.col(f"_off_{c}") + F.col(f"_before_{c}")).drop(f"_off_{c}")
    return ranked.drop("_pid")


def value_ranks(df: DataFrame, value: str, keys: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Distinct values per key with ``_c`` (rows holding the value), ``_start``
    (rows with a smaller value) and ``n`` (rows with a value)."""
    keys = list(keys)
    v = F.col(value).cast("double")
    counted = (df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    r = running_totals(counted, "_v", ["_c"], keys, partitions)
    return r.select(*keys, "_v", "_c", F.col("_before__c").alias("_start"), F.col("_total__c").alias("n"))


class _Bins(NamedTuple):
    """Values by key, and bins of them with their counts and how many values are smaller."""

    values: DataFrame
    bins: DataFrame


def _ranked(bins: DataFrame, of: Sequence[str], offset: Column) -> DataFrame:
    """Add to each bin how many values come before it."""
    order = Window.partitionBy(*of).orderBy("low")
    return bins.withColumn("start", offset + F.sum("count").over(order) - F.col("count"))


def _bins(df: DataFrame, key: Column, value: Column) -> _Bins:
    values = df.select(key.alias("key"), value.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    size = F.floor((F.least(F.log(F.abs("v")), F.lit(710.0)) + 746) * FOLD_BINS)
    code = F.when(F.col("v") == 0, 0).when(F.col("v") < 0, -size).otherwise(size)
    bins = values.groupBy("key", code.alias("code")).agg(F.count("*").alias("count"), F.min("v").alias("low"), F.max("v").alias("high"))
    return _Bins(values, materialize(_ranked(bins.drop("code"), ["key"], F.lit(0).cast("long"))))


def _select(found: _Bins, wanted: DataFrame) -> DataFrame:
    """(key, name, value, start) for each ``wanted`` (key, name, rank from 0): the value with that rank, and how many are smaller."""
    inside = (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("start") + F.col("count"))
    hit = wanted.join(found.bins, "key").where(inside)
    done = [hit.where("low = high")]
    widest = hit.where("low < high").agg(F.max("count")).first()[0]
    while widest is not None:
        left = hit.where("low < high").select("key", "name", "rank", F.col("low").alias("from"), F.col("high").alias("to"), F.col("start").alias("offset"))
        spans = left.select("key", "from", "to", "offset").distinct()
        few = widest <= FEW
        # halves keep the difference of very large values finite
        place = F.col("v") if few else F.floor((F.col("v") / 2 - F.col("from") / 2) / (F.col("to") / 2 - F.col("from") / 2) * BINS)
        # a few spans for each key: sent to the values, so that those of one key stay spread over all tasks
        bins = (found.values.join(F.broadcast(spans), "key").where(F.col("v").between(F.col("from"), F.col("to"))).groupBy("key", "from", "offset", place.alias("place"))
                .agg(F.count("*").alias("count"), F.min("v").alias("low"), F.max("v").alias("high")))
        hit = left.drop("to", "offset").join(_ranked(bins, ["key", "from"], F.col("offset")), ["key", "from"]).where(inside)
        if few:  # every value has a bin of its own
            done.append(hit)
            break
        hit = materialize(hit)
        done.append(hit.where("low = high"))
        widest = hit.where("low < high").agg(F.max("count")).first()[0]
    out = done[0].select("key", "name", F.col("low").alias("value"), "start")
    for part in done[1:]:
        out = out.unionByName(part.select("key", "name", F.col("low").alias("value"), "start"))
    return out


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` (nulls and NaN ignored).

    Returns one row per key combination that has values, with one double
    column per probability (named by ``names``, default ``q`` and the
    probability in thousandths, e.g. ``q250``) and ``n``, the number of values.
    """
    keys = list(keys)
    names = list(names) if names else [f"q{int(round(p * 1000)):03d}" for p in probs]
    found = _bins(df, F.struct(*keys) if keys else F.struct(F.lit(0).alias("all")), F.col(value))
    sizes = found.bins.groupBy("key").agg(F.sum("count").alias("n"))
    place = lambda p: (F.col("n") - 1) * F.lit(float(p))
    ranks = F.array(*[F.struct(F.lit(f"{i}{side}").alias("name"), at(place(p)).cast("long").alias("rank"))
                      for i, p in enumerate(probs) for side, at in (("a", F.floor), ("b", F.ceil))])
    picked = _select(found, sizes.select("key", F.explode(ranks).alias("w")).select("key", "w.name", "w.rank"))
    wide = picked.groupBy("key").agg(*[F.max(F.when(F.col("name") == f"{i}{side}", F.col("value"))).alias(f"{side}{i}")
                                       for i in range(len(probs)) for side in "ab"])
    between = []
    for i, (p, name) in enumerate(zip(probs, names)):
        low, high = F.col(f"a{i}"), F.col(f"b{i}")
        between.append(F.when(low == high, low).otherwise(low + (high - low) * (place(p) - F.floor(place(p)))).alias(name))
    # stored: one row for each key, which callers join more than once
    return materialize(wide.join(sizes, "key").select(*[F.col(f"key.{k}").alias(k) for k in keys], "n", *between))


def exact_quantiles_multi(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                          keys: Sequence[str] = ()) -> DataFrame:
    """Quantiles of several columns at once: ``<column>_q<thousandths>`` columns per key.

    The columns are stacked into one (column, value) relation so the same
    passes serve them all.
    """
    keys = list(keys)
    names = [f"q{int(round(p * 1000)):03d}" for p in probs]
    q = exact_quantiles(_stacked(df, columns, keys), "_val", probs, keys=[*keys, "_col"], names=names)
    aggs = [F.first(F.when(F.col("_col") == c, F.col(n)), ignorenulls=True).alias(f"{c}_{n}")
            for c in columns for n in names]
    return q.groupBy(*keys).agg(*aggs)


def _stacked(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_val")) for c in columns])
    return df.select(*keys, F.explode(pairs).alias("_s")).select(*keys, "_s._col", "_s._val")


class Scale(NamedTuple):
    """How a numeric column is prepared: nulls become ``fill``, values are clipped to ``low`` and ``high``, then centred and scaled."""

    fill: float
    low: float
    high: float
    q250: float
    q500: float
    q750: float


def fit_scales(df: DataFrame, columns: Sequence[str], clip: tuple[float, float] = (0.01, 0.99)) -> dict[str, Scale]:
    """Each column's median, the ``clip`` quantiles of the filled column, and the quartiles of the clipped one.

    Filling with the median and clipping keep the order of values, so one count of the raw values answers all: ranks of the filled
    column only shift behind the median by the number of nulls. Columns without values are filled with 0.
    """
    columns = list(columns)
    spark, found = df.sparkSession, _bins(_stacked(df, columns), F.struct("_col"), F.col("_val"))
    size = {r["key"]["_col"]: r["n"] for r in found.bins.groupBy("key").agg(F.sum("count").alias("n")).collect()}
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()

    def values(ranks: set[tuple[str, int]]) -> dict[tuple[str, int], tuple[float, int]]:
        wanted = spark.createDataFrame([((c,), str(r), r) for c, r in ranks], "key struct<_col: string>, name string, rank long")
        return {(r["key"]["_col"], int(r["name"])): (r["value"], r["start"]) for r in _select(found, wanted).collect()}

    middle = values({(c, r) for c, n in size.items() for r in ((n - 1) // 2, n // 2)})
    fill, smaller = {}, {}
    for c, n in size.items():
        (low, start), (high, after) = middle[c, (n - 1) // 2], middle[c, n // 2]
        fill[c], smaller[c] = low + (high - low) / 2, start if low == high else after
    spread = (*clip, 0.25, 0.5, 0.75)
    place = {(c, p): (size[c] + nulls[c] - 1) * p for c in size for p in spread}

    def raw_rank(c: str, rank: int) -> int | None:
        """Where a rank of the filled column lies among the raw values; None for the filling."""
        return rank if rank < smaller[c] else None if rank < smaller[c] + nulls[c] else rank - nulls[c]

    ends = {(c, r) for (c, _), h in place.items() for r in (math.floor(h), math.ceil(h))}
    known = values({(c, raw_rank(c, r)) for c, r in ends if raw_rank(c, r) is not None})
    value = {(c, r): fill[c] if raw_rank(c, r) is None else known[c, raw_rank(c, r)][0] for c, r in ends}

    def quantile(c: str, p: float, low: float = -math.inf, high: float = math.inf) -> float:
        h = place[c, p]
        a, b = (min(max(value[c, r], low), high) for r in (math.floor(h), math.ceil(h)))
        return a + (b - a) * (h - math.floor(h))

    out = {}
    for c in columns:
        if c in size:
            low, high = (quantile(c, p) for p in clip)
            out[c] = Scale(fill[c], low, high, *(quantile(c, p, low, high) for p in (0.25, 0.5, 0.75)))
        else:
            out[c] = Scale(0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    return out
