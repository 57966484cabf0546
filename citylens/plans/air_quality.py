"""Air-quality reports on the latest pollution readings.

The latest readings are found with ``row_number() <= k`` over a window; Spark
plans this as a WindowGroupLimit that keeps only the first k rows of each
group inside every map task before the shuffle, so a hot zone sends at most k
rows per task across the network instead of all of its readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.labels import air_band
from citylens.operators.rows import once_per
from citylens.plans.views import time_slots
from citylens.sources.warehouse import read_table

LATEST_READINGS = 1000
HIGH_AQI = 100


def pollution_with_time(spark: SparkSession, base: str, zoned: bool = False) -> DataFrame:
    """Pollution readings once per pollution_id with their time slot's date.

    With ``zoned``, readings without a zone are dropped first (copies share
    every column, so this is the same as dropping them after de-duplication).
    """
    p = read_table(spark, base, "fact_pollution")
    if zoned:
        p = p.where(F.col("fk_zone").isNotNull())
    p = once_per(p, "pollution_id")
    slots = F.broadcast(time_slots(spark, base, ["date"]).withColumnRenamed("date", "slot_date"))
    return p.join(slots, p["fk_time"] == slots["time_id"], "left")


def _latest(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    order = [F.col("slot_date").desc_nulls_last(), F.col("time_id").desc_nulls_last(),
             F.col("pollution_id").desc()]
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def _report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    zero = F.lit(0.0)
    agg = df.groupBy(*keys).agg(
        F.round(F.avg(F.coalesce("pm_25", zero)), 2).alias("pm25_mean"),
        F.round(F.avg(F.coalesce("no2", zero)), 2).alias("no2_mean"),
        F.round(F.avg(F.coalesce("aqi_index", zero)), 2).alias("aqi_mean"),
        F.count_if(F.coalesce("aqi_index", zero) > HIGH_AQI).alias("high_readings"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.withColumn("level", air_band("aqi_mean"))


def air_quality_report(spark: SparkSession, base: str, latest: int = LATEST_READINGS) -> DataFrame:
    """Mean pollutants, high-AQI readings and level over the latest readings.

    A global top-k: Spark runs it as a per-task top-k followed by a single
    merge of at most ``latest`` rows per task. An empty pollution table is an
    error, raised when the result is computed.
    """
    rows = pollution_with_time(spark, base)
    latest_rows = rows.orderBy(F.col("slot_date").desc_nulls_last(), F.col("time_id").desc_nulls_last(),
                               F.col("pollution_id").desc()).limit(latest)
    report = _report(latest_rows, [])
    return report.where(F.when(F.col("n_rows") > 0, F.lit(True)).otherwise(
        F.raise_error(F.lit("air_quality_report: the pollution table has no rows"))))


def air_quality_by_zone(spark: SparkSession, base: str, latest: int = LATEST_READINGS) -> DataFrame:
    """The air-quality report per zone, each on its own latest readings."""
    rows = pollution_with_time(spark, base, zoned=True)
    return _report(_latest(rows, ["fk_zone"], latest), ["fk_zone"])
