"""Statistics operators: quantiles, clipping, scaling and summaries.

Exact quantiles use Spark's ``percentile`` aggregate, which interpolates
linearly between order statistics (as the jobs require) and combines
per-partition value counts before the final merge, so its memory grows with
the number of *distinct* values of a group, not with its rows. The measures
here are rounded sensor readings with bounded distinct counts; for columns
where that does not hold, ``approx=True`` switches to ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.functions.cleaning import col_


def quantile(c: Column | str, q: float, approx: bool = False, accuracy: int = 10000) -> Column:
    """Aggregate: the ``q`` quantile of ``c`` (nulls ignored)."""
    if approx:
        return F.percentile_approx(col_(c), q, accuracy)
    return F.percentile(col_(c), F.lit(q))


def clip_bounds(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99,
                keys: Sequence[str] = ()) -> DataFrame:
    """Fit clipping bounds: ``<col>_lo`` and ``<col>_hi`` per key (one row when no keys)."""
    aggs = []
    for c in cols:
        aggs += [quantile(c, lo).alias(f"{c}_lo"), quantile(c, hi).alias(f"{c}_hi")]
    return df.groupBy(*keys).agg(*aggs)


def apply_clip(df: DataFrame, bounds: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
               skip_equal: bool = False, suffix: str = "") -> DataFrame:
    """Clip each column to its fitted bounds; null stays null.

    ``bounds`` has one row per key (one row in total for global bounds) and is
    joined by broadcast: its size is the number of keys, not of rows. With
    ``skip_equal`` a column whose bounds are equal is left unclipped.
    """
    joined = df.join(F.broadcast(bounds), list(keys), "left") if keys else df.crossJoin(F.broadcast(bounds))
    out = joined
    for c in cols:
        lo, hi, x = F.col(f"{c}_lo"), F.col(f"{c}_hi"), F.col(c)
        clipped = F.when(x.isNotNull(), F.least(F.greatest(x, lo), hi))
        if skip_equal:
            clipped = F.when(hi > lo, clipped).otherwise(x)
        out = out.withColumn(c + suffix, clipped)
    return out.drop(*[f"{c}_{s}" for c in cols for s in ("lo", "hi")])


def moments(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Mean and population standard deviation per column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd")]
    return df.groupBy(*keys).agg(*aggs)


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """``(x - mean) / sd`` with 0 when the deviation is 0."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(sd == 0, F.lit(0.0)).otherwise((x - mean) / sd)


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix>`` = population z-score of each column (0 for a constant column).

    The statistics are one global row, joined by broadcast.
    """
    stats = moments(df, cols)
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        out = out.withColumn(c + suffix, zscore(F.col(c), F.col(f"{c}_mean"), F.col(f"{c}_sd")))
    return out.drop(*[f"{c}_{s}" for c in cols for s in ("mean", "sd")])


def summary_aggs(c: Column | str, approx: bool = False) -> list[Column]:
    """count, mean, sample sd, min, p25, p50, p75, max of a column."""
    c = col_(c)
    return [F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd"),
            F.min(c).alias("min"), quantile(c, 0.25, approx).alias("p25"),
            quantile(c, 0.5, approx).alias("p50"), quantile(c, 0.75, approx).alias("p75"),
            F.max(c).alias("max")]
