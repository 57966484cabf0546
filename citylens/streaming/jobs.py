"""Streaming jobs: request-log ingestion, windowed request counts and the
monthly traffic aggregates maintained from the traffic facts.

All keep their progress in a checkpoint folder, so a stopped query
resumes where it left off. The aggregates drop duplicates within an event-time
watermark, which bounds the state kept for them; ingestion keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.cleaning import finite
from citylens.plans.alerts import alert_changes, all_signals, episodes_of
from citylens.plans.monitoring import gauge_alerts_stream, gauge_signals, gauges, log_rows, predict_rows, request_counts
from citylens.plans.views import time_months
from citylens.session import new_work_path
from citylens.streaming.sinks import KeyedTable, append_new, read_stream

#: How far behind the newest event a late request may arrive and still be counted in its window.
LOG_LATENESS = "45 minutes"
#: How long after landing an exact copy of a traffic row may be delivered again.
TRAFFIC_COPY_DELAY = "1 day"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_api_log(spark: SparkSession, base: str, target: str, checkpoint: str,
                   available_now: bool = True):
    """Append the request log, once per request_id, to a table partitioned by day.

    Each micro-batch is checked against the stored requests of its days, so requests count however late they arrive, a batch that is
    delivered again changes nothing, and the stream keeps no state.
    """
    s = (read_stream(spark, base, "api_log")
         .withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))))
    s = s.select("request_id", "ts", "day", "method", "endpoint", "status", "duration_ms", "objective",
                 "model_version", "input_json", "output_json")
    return _run(s.writeStream.foreachBatch(lambda batch, _: append_new(batch, target, "request_id", "day")), checkpoint, available_now)


def api_log_ingest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Ingest the request log as a stream and return the resulting table."""
    root = target or new_work_path(spark, "api_log_ingest")
    ingest_api_log(spark, base, f"{root}/table", f"{root}/checkpoint")
    t = spark.read.parquet(f"{root}/table")
    return t.select("request_id", "ts", "day", "method", "endpoint", "status", "duration_ms", "objective",
                    "model_version", "input_json", "output_json")


def count_requests_stream(spark: SparkSession, base: str, root: str, available_now: bool = True):
    """Streaming request and error counts per endpoint and 5-minute window, upserted by key."""
    table = KeyedTable(f"{root}/table", ["endpoint", "window_start"], "date(window_start)")
    s = (read_stream(spark, base, "api_log").withWatermark("ts", LOG_LATENESS)
         .dropDuplicatesWithinWatermark(["request_id"]))
    counts = request_counts(s, 5)
    w = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.upsert(df, bid))
    _run(w, f"{root}/checkpoint", available_now)
    return table


def windowed_request_counts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Requests and server errors per endpoint in 5-minute event-time windows, from a stream."""
    root = target or new_work_path(spark, "windowed_request_counts")
    table = count_requests_stream(spark, base, root)
    out = table.read(spark)
    return out.select("endpoint", "window_start", "window_end", "n_requests", "n_errors", "rate_per_s")


def monthly_traffic_stream(spark: SparkSession, base: str, root: str, available_now: bool = True):
    """Per-zone monthly traffic aggregates kept up to date from the traffic fact stream.

    Exact copies of a row (same circulation_id) are dropped within a watermark
    on the landing time; the aggregate state is keyed by zone and month (a
    bounded set), so rows landing weeks late still update their month.
    """
    table = KeyedTable(f"{root}/table", ["fk_zone", "month"], "month")
    s = read_stream(spark, base, "fact_circulation").withColumn("landed", F.col("loaded_at").cast("timestamp"))
    s = (s.withWatermark("landed", TRAFFIC_COPY_DELAY).dropDuplicatesWithinWatermark(["circulation_id"])
         .where(F.col("fk_zone").isNotNull() & F.col("congestion_index").isNotNull()))
    tm = F.broadcast(time_months(spark, base))
    j = s.join(tm, s["fk_time"] == tm["time_id"].cast("double"), "inner")
    agg = j.groupBy("fk_zone", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("congestion_index").alias("congestion_mean"),
        F.avg(finite("vitesse")).alias("vitesse_mean"), F.avg("temps_trajet_min").alias("temps_trajet_mean"))
    w = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.upsert(df, bid))
    _run(w, f"{root}/checkpoint", available_now)
    return table


def traffic_monthly_stream(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Monthly traffic aggregates per zone maintained from fact_circulation read as a stream."""
    root = target or new_work_path(spark, "traffic_monthly_stream")
    table = monthly_traffic_stream(spark, base, root)
    return table.read(spark).select("fk_zone", "month", "n_rows", "congestion_mean", "vitesse_mean",
                                    "temps_trajet_mean")


def gauge_alerts_streaming(spark: SparkSession, base: str, root: str, available_now: bool = True):
    """Sustained gauge alerts computed from the request log read as a stream (append-only table).

    Requests that arrive more than ``LOG_LATENESS`` behind the newest one are left out.
    """
    s = (read_stream(spark, base, "api_log").withWatermark("ts", LOG_LATENESS)
         .dropDuplicatesWithinWatermark(["request_id"]))
    alerts = gauge_alerts_stream(gauge_signals(gauges(predict_rows(s))))
    w = alerts.writeStream.format("parquet").option("path", f"{root}/table").outputMode("append")
    _run(w, f"{root}/checkpoint", available_now)
    return spark.read.parquet(f"{root}/table")


def gauge_alert_stream(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Alerts fired from the request log read as a stream: a gauge rule held for 30 seconds of requests."""
    root = target or new_work_path(spark, "gauge_alert_stream")
    return gauge_alerts_streaming(spark, base, root).select("rule", "key", "started_at", "fired_at")


def sustained_alerts_streaming(spark: SparkSession, base: str, root: str, available_now: bool = True) -> DataFrame:
    """Firing and resolved alerts of all rules, appended to a table as the request log and the verdicts on predictions arrive.

    The watermark closes windows ``LOG_LATENESS`` after the newest row; later rows are left out, and alerts are told
    as soon as no row can change them. State holds open windows, recent ids and one run per rule and key.
    """
    log = read_stream(spark, base, "api_log").withWatermark("ts", LOG_LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    verdicts = (read_stream(spark, base, "prediction_feedback").withWatermark("observed_at", LOG_LATENESS)
                .dropDuplicatesWithinWatermark(["feedback_id"]))
    changes = alert_changes(all_signals(log, verdicts, log_rows(spark, base)))
    w = changes.writeStream.format("parquet").option("path", f"{root}/table").outputMode("append")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        _run(w, f"{root}/checkpoint", available_now)
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.parquet(f"{root}/table")


def sustained_alert_stream(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The alerts of all rules that the streamed request log has settled."""
    return episodes_of(sustained_alerts_streaming(spark, base, target or new_work_path(spark, "sustained_alert_stream")))
