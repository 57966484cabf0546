"""Row-level operators: de-duplication and picking one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Partitions into which the rows of one input partition are dealt to find copies.
PARTS = 4


def once_per(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key value.

    The facts repeat rows under the same id only as exact copies, so any copy
    may stand for the key. This is one shuffle on the key, which is uniform
    (ids, not zones), so no task receives a hot group. The number of
    partitions follows the input, so that a task holds no more rows of a larger one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(PARTS * df.rdd.getNumPartitions(), *keys).dropDuplicates(keys)


def pick_one(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
             columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order`` (list of sort expressions).

    Written as ``min_by`` over a struct of the sort keys, so it aggregates
    partially before the shuffle instead of sorting each key's rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    sort_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(c) for c in cols])
    picked = df.groupBy(*keys).agg(F.min_by(payload, sort_struct).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def asc_nulls_last(c: Column) -> Column:
    """Sort key putting nulls after every value in an ascending min_by."""
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def desc_key(c: Column) -> Column:
    """Sort key for descending order (largest first, nulls last) in min_by."""
    return F.struct(c.isNull().alias("n"), (-c).alias("v"))
