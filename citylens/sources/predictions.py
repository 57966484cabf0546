"""Keyed prediction tables on Parquet, upserted by (pred_date, zone_id, mode_transport).

Each upsert rewrites the years it touches (a full outer join on the key) and
commits them at once; readers take the newest committed version. Rows outside
the prediction window are not stored; on a key conflict the value changes and
``created_at`` keeps its first value, so re-running a batch changes nothing
but ``updated_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.streaming.sinks import KeyedTable

WINDOW_START = dt.date(2027, 1, 1)
WINDOW_END = dt.date(2029, 12, 31)
KEYS = ["pred_date", "zone_id", "mode_transport"]


class PredictionTable:
    def __init__(self, path: str, value_col: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END):
        self.table = KeyedTable(path, KEYS, "annee")
        self.value_col = value_col
        self.start, self.end = start, end

    def read(self, spark: SparkSession) -> DataFrame | None:
        return self.table.read(spark)

    def upsert(self, batch: DataFrame, at: dt.datetime) -> None:
        """Merge ``batch`` (pred_date, zone_id, mode_transport, zone_name, value) written at ``at``."""
        spark = batch.sparkSession
        b = batch.where(F.col("pred_date").between(F.lit(self.start), F.lit(self.end))).select(
            *KEYS, F.year("pred_date").alias("annee"), F.month("pred_date").alias("mois"),
            F.coalesce("zone_name", F.lit("")).alias("zone_name"), F.col(self.value_col),
            F.lit(at).cast("timestamp").alias("created_at"), F.lit(at).cast("timestamp").alias("updated_at"))

        def merge(old: DataFrame, new: DataFrame) -> DataFrame:
            j = old.alias("o").join(new.alias("n"), KEYS, "full_outer")
            pick = lambda c: F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c)
            return j.select(*KEYS, pick("annee"), pick("mois"), pick("zone_name"),
                            F.when(F.col("n.created_at").isNotNull(), F.col(f"n.{self.value_col}"))
                            .otherwise(F.col(f"o.{self.value_col}")).alias(self.value_col),
                            F.coalesce(F.col("o.created_at"), F.col("n.created_at")).alias("created_at"),
                            pick("updated_at"))

        last = self.table.latest(spark)
        self.table.upsert(b, 0 if last is None else last + 1, merge)
