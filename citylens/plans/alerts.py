"""Alerts on the scoring service that fire once a condition has held for 30 seconds without a break.

Every rule is reduced to one signal per key and evaluation tick: windowed
aggregates that work on the stored log and on a stream of it. What is left is
small, whatever the traffic, and is followed in time order: with windows over the
stored log, with state and event-time timers on a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from citylens.operators.rows import once_per
from citylens.plans.monitoring import (CONFIDENCE_DROP, DRIFT_LIMIT, LATENCY_BUCKETS, MISSING_LIMIT, gauges, log_rows, p95_from_buckets,
                                       predict_rows)
from citylens.sources.warehouse import read_table

TICK, HOLD = 10, 30
#: Rule: severity, and the value above which its condition is true.
RULES = {"HighLatencyP95": ("warning", 1.0), "HighErrorRate": ("critical", 0.05), "AccuracyDrop": ("critical", 0.05),
         "DataDrift": ("warning", DRIFT_LIMIT), "ConfidenceDrop": ("warning", CONFIDENCE_DROP), "MissingValues": ("warning", MISSING_LIMIT)}
#: Share of correct predictions of each objective's model when it was put into service.
BASELINE_ACCURACY = {"1": 0.92, "2": 0.9989, "3": 0.667, "4": 0.91}


def _signal(rule: str, key: Column, value: Column, lasts: int | None) -> list[Column]:
    """One rule's row at the end of window ``w``; its condition lasts some seconds, or until the next row if null."""
    return [F.lit(rule).alias("rule"), key.alias("key"), F.window_time("w").alias("at"), F.col("w.end").alias("tick"),
            value.alias("value"), F.coalesce(value > RULES[rule][1], F.lit(False)).alias("firing"), F.lit(lasts).cast("int").alias("lasts")]


def service_signals(log: DataFrame) -> DataFrame:
    """p95 latency of each endpoint, and the share of server errors, over the last two minutes at every tick with requests."""
    tick, recent = F.window("ts", f"{TICK} seconds"), F.window("t", "2 minutes", f"{TICK} seconds")
    names = ["n", "n_5xx", *(f"c{i}" for i in range(len(LATENCY_BUCKETS))), "c_zero"]
    seconds = F.col("duration_ms") / 1000
    counts = [F.count("*"), F.count_if(F.col("status") >= 500), *(F.count_if(seconds <= b) for b in [*LATENCY_BUCKETS, 0])]
    ticks = log.groupBy("endpoint", tick.alias("t")).agg(*(c.alias(n) for c, n in zip(counts, names)))
    total = [F.sum(n).alias(n) for n in names]
    latency = ticks.where(F.col("endpoint") != "/metrics").groupBy("endpoint", recent.alias("w")).agg(*total)
    errors = ticks.groupBy(recent.alias("w")).agg(*total[:2])
    # a rate is a count per second, and quiet services are taken to have one request a second
    share = (F.col("n_5xx") / 120) / F.greatest(F.col("n") / 120, F.lit(1.0))
    return (latency.select(*_signal("HighLatencyP95", F.col("endpoint"), p95_from_buckets(F.col("n"), [F.col(n) for n in names[2:]]), TICK))
            .unionByName(errors.select(*_signal("HighErrorRate", F.lit("all"), share, TICK))))


def gauge_signals(log: DataFrame) -> DataFrame:
    """Each objective's latest confidence drop, drift and missing share at every tick that brought predictions."""
    values = ["confidence", "baseline_confidence", "drift_score", "missing_ratio"]
    latest = (gauges(predict_rows(log)).groupBy("objective", F.window("ts", f"{TICK} seconds").alias("w"))
              .agg(F.max_by(F.struct(*values), F.struct("ts", "request_id")).alias("g")))
    rules = {"ConfidenceDrop": F.col("g.baseline_confidence") - F.col("g.confidence"), "DataDrift": F.col("g.drift_score"), "MissingValues": F.col("g.missing_ratio")}
    limit = F.create_map(*[F.lit(v) for rule in rules for v in (rule, RULES[rule][1])])
    rows = latest.select("objective", F.window_time("w").alias("at"), F.col("w.end").alias("tick"),
                         F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), value.alias("value")) for rule, value in rules.items()])).alias("s"))
    firing = F.coalesce(F.col("s.value") > limit[F.col("s.rule")], F.lit(False))
    return rows.select("s.rule", F.col("objective").alias("key"), "at", "tick", "s.value", firing.alias("firing"), F.lit(None).cast("int").alias("lasts"))


def accuracy_signals(feedback: DataFrame, log: DataFrame) -> DataFrame:
    """By how much each objective's share of correct predictions, over the verdicts of the last day, is below its baseline, every hour."""
    predictions = log.where(F.col("objective").isNotNull()).select("request_id", "objective")
    judged = feedback.where(F.col("correct").isNotNull()).join(predictions, "request_id")
    share = judged.groupBy("objective", F.window("observed_at", "1 day", "1 hour").alias("w")).agg(F.avg(F.col("correct").cast("double")).alias("share"))
    baseline = F.create_map(*[F.lit(v) for item in BASELINE_ACCURACY.items() for v in item])[F.col("objective")]
    return share.select(*_signal("AccuracyDrop", F.col("objective"), baseline - F.col("share"), 3600))


def all_signals(log: DataFrame, feedback: DataFrame, stored_log: DataFrame) -> DataFrame:
    """The signals of all rules; ``stored_log`` tells which objective a judged request had."""
    return service_signals(log).unionByName(gauge_signals(log)).unionByName(accuracy_signals(feedback, stored_log))


def severity() -> Column:
    return F.create_map(*[F.lit(v) for rule, (level, _) in RULES.items() for v in (rule, level)])[F.col("rule")]


def alert_episodes(signals: DataFrame) -> DataFrame:
    """(rule, severity, key, started_at, fired_at, resolved_at) of every alert, from stored signals.

    A condition holds from its tick until the next one of the same rule and key, or as long as the signal lasts if that ends sooner.
    Runs of such spans without a gap are one alert if the condition is still true 30 seconds after the start.
    Alerts that the latest signal of all leaves open have no end.
    """
    series = Window.partitionBy("rule", "key").orderBy("tick")
    second = lambda c: F.unix_seconds(F.col(c))
    now = signals.agg(F.max(second("tick")).alias("now"))
    spans = signals.select("rule", "key", "firing", second("tick").alias("begin"), "lasts", F.lead(second("tick")).over(series).alias("next"), "tick")
    spans = spans.withColumn("end", F.least("next", F.col("begin") + F.col("lasts")))
    joined = F.lag(F.when(F.col("firing"), F.col("end"))).over(series) == F.col("begin")
    runs = (spans.withColumn("new", F.when(F.col("firing") & ~F.coalesce(joined, F.lit(False)), 1).otherwise(0))
            .withColumn("run", F.sum("new").over(series)).where("firing").groupBy("rule", "key", "run")
            .agg(F.min("begin").alias("started"), F.when(F.count("end") == F.count("*"), F.max("end")).alias("ended")))
    held = runs.crossJoin(F.broadcast(now)).where((F.col("started") + HOLD <= F.col("now")) & (F.col("ended").isNull() | (F.col("ended") > F.col("started") + HOLD)))
    return held.select("rule", severity().alias("severity"), "key", F.timestamp_seconds("started").alias("started_at"),
                       F.timestamp_seconds(F.col("started") + HOLD).alias("fired_at"), F.timestamp_seconds(F.when(F.col("ended") <= F.col("now"), F.col("ended"))).alias("resolved_at"))


class AlertProcessor(StatefulProcessor):
    """Follows one rule and key: tells when an alert fires and when it is resolved.

    Signals arrive in order, as windows close with the watermark. Between signals, timers fire alerts whose condition went on
    and end those whose signal lapsed.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", "started long, until long, fired boolean")

    def _settle(self, key: tuple, run: tuple | None, now: int, until: int | None) -> tuple[tuple | None, list[Row]]:
        """The run after ``now``, with a condition known to be true up to ``until``, and what there is to tell."""
        told = []
        if run:
            started, _, fired = run
            due = started + HOLD
            if not fired and due <= now and (until is None or until > due):
                told.append(Row(rule=key[0], key=key[1], state="firing", at=due, started=started))
                fired = True
            run = (started, until, fired)
        return run, told

    def _end(self, key: tuple, run: tuple) -> list[Row]:
        return [Row(rule=key[0], key=key[1], state="resolved", at=run[1], started=run[0])] if run[2] else []

    def _timers(self, run: tuple | None, add: bool) -> None:
        for second in {run[0] + HOLD, run[1]} - {None} if run else ():
            (self.handle.registerTimer if add else self.handle.deleteTimer)(second * 1000)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = run = tuple(self.run.get()) if self.run.exists() else None
        for row in sorted(rows, key=lambda r: r["tick"]):
            tick = row["tick"]
            until = min(tick, run[1]) if run and run[1] is not None else tick
            run, told = self._settle(key, run, tick, until)
            if run and (until < tick or not row["firing"]):
                told += self._end(key, run)
                run = None
            yield from told
            if row["firing"]:
                started, _, fired = run or (tick, None, False)
                run = (started, None if row["lasts"] is None else tick + row["lasts"], fired)
        self._timers(before, False)
        self._timers(run, True)
        self.run.update(run) if run else self.run.clear()

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.run.exists():
            run, now = tuple(self.run.get()), expiredTimerInfo.getExpiryTimeInMs() // 1000
            run, told = self._settle(key, run, now, run[1])
            if run[1] is not None and run[1] <= now:
                told += self._end(key, run)
                self.run.clear()
            else:
                self.run.update(run)
            yield from told

    def close(self) -> None:
        pass


def alert_changes(signals: DataFrame) -> DataFrame:
    """(rule, severity, key, state, at, started_at): when alerts fire and are resolved, from a stream of signals."""
    changes = (signals.select("rule", "key", "at", F.unix_seconds("tick").alias("tick"), "firing", "lasts").groupBy("rule", "key")
               .transformWithState(AlertProcessor(), "rule string, key string, state string, at long, started long", "Append", "EventTime"))
    return changes.select("rule", severity().alias("severity"), "key", "state", F.timestamp_seconds("at").alias("at"), F.timestamp_seconds("started").alias("started_at"))


def episodes_of(changes: DataFrame) -> DataFrame:
    """One row per alert from its changes, as ``alert_episodes`` gives."""
    at = lambda state: F.max(F.when(F.col("state") == state, F.col("at")))
    return (changes.groupBy("rule", "severity", "key", "started_at").agg(at("firing").alias("fired_at"), at("resolved").alias("resolved_at"))
            .select("rule", "severity", "key", "started_at", "fired_at", "resolved_at"))


def sustained_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of six rules: p95 latency per endpoint, server errors, and each model's accuracy, drift, confidence and missing inputs."""
    log = log_rows(spark, base)
    return alert_episodes(all_signals(log, once_per(read_table(spark, base, "prediction_feedback"), "feedback_id"), log))
