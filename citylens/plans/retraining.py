"""Which of the prediction models to train again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.operators.rows import once_per
from citylens.plans.alerts import BASELINE_ACCURACY
from citylens.plans.monitoring import log_rows
from citylens.sources.warehouse import read_table

#: A model is too old after this many days, and has degraded when its accuracy falls this far below the baseline.
MAX_AGE_DAYS, ACCURACY_DROP = 7, 0.05


def retraining_plan(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per objective: the version in service, its age and observed accuracy, and whether to train it again.

    The version in service is the latest one that answered requests; its name spells when it was trained (UTC). Age is counted from the newest
    request of the whole log. Versions of unreadable or unknown age count as too old; without verdicts a model is not called degraded.
    """
    spark = log.sparkSession
    limits = spark.createDataFrame([(o, round(a - ACCURACY_DROP, 6)) for o, a in BASELINE_ACCURACY.items()], "objective string, least double")
    predictions = log.where(F.col("objective").isNotNull()).select("request_id", "objective", "model_version")
    now = log.agg(F.max("ts").alias("now"))
    version = predictions.groupBy("objective").agg(F.max("model_version").alias("model_version"))
    judged = (feedback.where(F.col("correct").isNotNull()).select("request_id", "correct").join(predictions, "request_id")
              .groupBy("objective", "model_version").agg(F.count("*").alias("n_judged"), F.avg(F.col("correct").cast("double")).alias("accuracy")))
    trained = F.try_to_timestamp("model_version", F.lit("yyyyMMdd'T'HHmmssX"))
    rows = (limits.join(version, "objective", "left").join(judged, ["objective", "model_version"], "left").crossJoin(F.broadcast(now))
            .withColumn("age_days", (F.unix_micros("now") - F.unix_micros(trained)) / 86_400e6))
    too_old = F.coalesce(F.col("age_days") > MAX_AGE_DAYS, F.lit(True))
    degraded = F.coalesce(F.col("accuracy") < F.col("least"), F.lit(False))
    return rows.select("objective", "model_version", "age_days", F.coalesce("n_judged", F.lit(0)).cast("long").alias("n_judged"), "accuracy",
                       too_old.alias("too_old"), degraded.alias("degraded"), (too_old | degraded).alias("retrain"))


def model_retraining_plan(spark: SparkSession, base: str) -> DataFrame:
    """Decide for each of the four models whether its age or its observed accuracy calls for training."""
    return retraining_plan(log_rows(spark, base), once_per(read_table(spark, base, "prediction_feedback"), "feedback_id"))
