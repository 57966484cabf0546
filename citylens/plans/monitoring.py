"""Health of the scoring service, computed from its request log.

Per-request gauges (missing inputs, out-of-range inputs, input age,
confidence) are stateless column expressions over the parsed payloads, so the
same code serves a batch over the log and a streaming query on it. Windowed
rates and percentiles are event-time window aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.payload import field_type, is_missing, number, parse_object, text
from citylens.operators.rows import once_per
from citylens.sources.warehouse import read_table

#: Model input features expected per objective ('1' traffic, '2' routes, '3' risk, '4' emissions).
FEATURES = {
    "1": [],
    "2": ["vitesse", "temps_trajet_min", "congestion_index"],
    "3": ["volume", "taux_1000", "year", "month", "zone_id", "type", "categorie", "zone_nom"],
    "4": ["activity_value", "emission_factor", "dechets_kg", "station_kwh", "year", "month", "mode",
          "activity_type"],
}

#: Inclusive valid ranges of numeric inputs per objective; values outside count as drift.
RANGES = {
    "1": {"steps": (1, 36)},
    "2": {"vitesse": (1, 140), "temps_trajet_min": (1, 300), "congestion_index": (0, 9)},
    "3": {"volume": (0, 100000), "taux_1000": (0, 1000), "year": (2020, 2035), "month": (1, 12),
          "zone_id": (0, 100000)},
    "4": {"activity_value": (0, 100000), "emission_factor": (0, 20), "dechets_kg": (0, 50000),
          "station_kwh": (0, 100000), "year": (2020, 2035), "month": (1, 12)},
}

#: Baseline confidence and latency (seconds) per objective.
BASELINES = {"1": (0.86, 0.25), "2": (0.90, 0.30), "3": (0.72, 0.30), "4": (0.84, 0.35)}

#: Alert thresholds: latency over this multiple of the baseline, confidence this far
#: below the baseline, drift and missing shares above these values.
LATENCY_FACTOR = 3.0
CONFIDENCE_DROP = 0.10
DRIFT_LIMIT = 0.30
MISSING_LIMIT = 0.20

#: Latency histogram bucket bounds in seconds (the last bucket is unbounded).
LATENCY_BUCKETS = [0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10]


def _by_objective(values: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for obj, val in values.items():
        cond = F.col("objective") == obj
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(default) if default is not None else expr


def log_rows(spark: SparkSession, base: str) -> DataFrame:
    """The request log once per request_id."""
    return once_per(read_table(spark, base, "api_log"), "request_id")


def predict_rows(log: DataFrame) -> DataFrame:
    """Prediction requests with parsed payload ``v`` and response ``out``."""
    return (log.where(F.col("objective").isNotNull())
            .withColumn("v", parse_object(F.col("input_json")))
            .withColumn("out", parse_object(F.col("output_json"))))


def missing_ratio() -> Column:
    v = F.col("v")
    per = {}
    for obj, feats in FEATURES.items():
        if not feats:
            per[obj] = F.lit(0.0)
        else:
            missing = sum(F.when(v.isNull() | is_missing(v, f), 1).otherwise(0) for f in feats)
            per[obj] = missing / float(len(feats))
    return _by_objective(per, F.lit(0.0))


def drift_score() -> Column:
    v = F.col("v")
    per = {}
    for obj, ranges in RANGES.items():
        present = sum(F.when(number(v, f).isNotNull(), 1).otherwise(0) for f in ranges)
        outside = sum(F.when(number(v, f).isNotNull() & ~number(v, f).between(lo, hi), 1).otherwise(0)
                      for f, (lo, hi) in ranges.items())
        per[obj] = F.when(present > 0, outside / present).otherwise(F.lit(0.0))
    return _by_objective(per, F.lit(0.0))


def freshness_seconds() -> Column:
    """Seconds between the request and the time its inputs describe, floored at 0."""
    v = F.col("v")
    keys = ["timestamp", "event_time", "date"]
    present = [field_type(v, k).isNotNull() & (field_type(v, k) != "VOID") for k in keys]
    stamp = None
    for k, p in zip(keys, present):
        parsed = F.try_to_timestamp(text(v, k))
        stamp = F.when(p, parsed) if stamp is None else stamp.when(p, parsed)
    ym = F.try_make_timestamp(number(v, "year").try_cast("int"), number(v, "month").try_cast("int"), F.lit(1),
                              F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    stamp = stamp.otherwise(ym)
    age = (F.unix_micros(F.col("ts")) - F.unix_micros(stamp)) / 1e6
    return F.coalesce(F.greatest(age, F.lit(0.0)), F.lit(0.0))


def input_health(predict: DataFrame) -> DataFrame:
    return predict.select("request_id", "objective", "ts", "duration_ms",
                          missing_ratio().alias("missing_ratio"), drift_score().alias("drift_score"),
                          freshness_seconds().alias("freshness_s"))


def prediction_input_health(spark: SparkSession, base: str) -> DataFrame:
    """Per prediction request: share of missing features, share out of range, input age."""
    return input_health(predict_rows(log_rows(spark, base))).select(
        "request_id", "objective", "missing_ratio", "drift_score", "freshness_s")


def _inverse_cv(arr: Column) -> Column:
    n = F.size(arr)
    mean = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / n
    var = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n
    ok = arr.isNotNull() & (n > 0) & ~F.exists(arr, lambda x: x.isNull())
    return F.when(ok, 1.0 / (1.0 + F.sqrt(var) / (F.abs(mean) + 1e-9)))


def confidence() -> Column:
    """Confidence of a response, falling back to the objective's baseline."""
    out = F.col("out")
    p = number(out, "probability")
    pred = number(out, "prediction")
    forecast = F.when(field_type(out, "forecast").startswith("ARRAY"),
                      F.try_variant_get(out, "$.forecast", "array<double>"))
    co2, kwh = number(out, "co2_kg"), number(out, "energie_kwh")
    emis = F.when(co2.isNotNull() & kwh.isNotNull(), F.array(F.abs(co2), F.abs(kwh)))
    per = {"3": F.greatest(p, 1 - p), "2": 1.0 / (1.0 + F.exp(-F.abs(pred))),
           "1": _inverse_cv(forecast), "4": _inverse_cv(emis)}
    base = {o: F.lit(b[0]) for o, b in BASELINES.items()}
    return F.coalesce(_by_objective(per), _by_objective(base))


def prediction_confidence(spark: SparkSession, base: str) -> DataFrame:
    """Per prediction response: a confidence score with per-objective fallbacks."""
    return predict_rows(log_rows(spark, base)).select("request_id", "objective", confidence().alias("confidence"))


def gauges(predict: DataFrame) -> DataFrame:
    """All per-request gauges of prediction requests, with the baselines of each request's objective."""
    h = predict.select("request_id", "objective", "ts", "duration_ms", missing_ratio().alias("missing_ratio"),
                  drift_score().alias("drift_score"), freshness_seconds().alias("freshness_s"),
                  confidence().alias("confidence"))
    return h.select("*", _by_objective({o: F.lit(b[0]) for o, b in BASELINES.items()}).alias("baseline_confidence"),
                    _by_objective({o: F.lit(b[1]) for o, b in BASELINES.items()}).alias("baseline_latency_s"))


def health_rows(spark: SparkSession, base: str) -> DataFrame:
    """The gauges of all logged prediction requests."""
    return gauges(predict_rows(log_rows(spark, base)))


def alert_events(health: DataFrame) -> DataFrame:
    """One event per request and rule broken (latency, confidence, drift, missing)."""
    latency = F.col("duration_ms") / 1000.0
    rules = [
        ("latency", latency > LATENCY_FACTOR * F.col("baseline_latency_s"), latency),
        ("confidence_decrease", F.col("confidence") < F.col("baseline_confidence") - CONFIDENCE_DROP, F.col("confidence")),
        ("drift_detected", F.col("drift_score") > DRIFT_LIMIT, F.col("drift_score")),
        ("missing_values", F.col("missing_ratio") > MISSING_LIMIT, F.col("missing_ratio")),
    ]
    events = F.array(*[F.when(cond, F.struct(F.lit(name).alias("alert"), val.cast("double").alias("value")))
                       for name, cond, val in rules])
    x = health.select("request_id", "objective", "ts", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
    return x.select("request_id", "objective", "ts", "e.alert", "e.value")


def health_alert_events(spark: SparkSession, base: str) -> DataFrame:
    """Alert events per prediction and rule broken."""
    return alert_events(health_rows(spark, base))


def latest_health(spark: SparkSession, base: str) -> DataFrame:
    """Per objective: the latest value of each gauge, its baselines, and the worst drift."""
    h = health_rows(spark, base)
    order = F.struct("ts", "request_id")
    g = h.groupBy("objective").agg(
        F.max_by(F.struct("ts", "missing_ratio", "drift_score", "confidence", "duration_ms",
                          "baseline_confidence", "baseline_latency_s"), order).alias("l"),
        F.max("drift_score").alias("max_drift"))
    return g.select("objective", "l.ts", "l.missing_ratio", "l.drift_score", "l.confidence",
                    (F.col("l.duration_ms") / 1000.0).alias("latency_s"), "l.baseline_confidence",
                    "l.baseline_latency_s", "max_drift")


# --- windowed service metrics ----------------------------------------------------------

def p95_from_buckets(n: Column, cum: list[Column], q: float = 0.95) -> Column:
    """Histogram quantile with linear interpolation inside the first bucket reaching q*n."""
    r = F.lit(q) * n
    bounds = LATENCY_BUCKETS
    expr = F.lit(float(bounds[-1]))
    for i in reversed(range(len(bounds))):
        lo = 0.0 if i == 0 else float(bounds[i - 1])
        c_lo = cum[i - 1] if i > 0 else cum[-1]  # requests at or below the lower bound (0 s for the first)
        c_hi = cum[i]
        val = F.lit(lo) + F.coalesce(F.lit(float(bounds[i]) - lo) * F.try_divide(r - c_lo, c_hi - c_lo), F.lit(0.0))
        expr = F.when(c_hi >= r, val).otherwise(expr)
    return expr


def latency_stats(log: DataFrame, minutes: int = 2) -> DataFrame:
    """Mean and bucket-interpolated p95 latency per endpoint and window (metrics scrapes excluded)."""
    x = log.where(F.col("endpoint") != "/metrics").withColumn("lat", F.col("duration_ms") / 1000.0)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("lat").alias("mean_s")]
    aggs += [F.count_if(F.col("lat") <= b).alias(f"c{i}") for i, b in enumerate(LATENCY_BUCKETS)]
    aggs += [F.count_if(F.col("lat") <= 0).alias("c_zero")]
    g = x.groupBy("endpoint", F.window("ts", f"{minutes} minutes").alias("w")).agg(*aggs)
    cum = [F.col(f"c{i}") for i in range(len(LATENCY_BUCKETS))] + [F.col("c_zero")]
    return g.select("endpoint", F.col("w.start").alias("window_start"), "n", "mean_s",
                    p95_from_buckets(F.col("n"), cum).alias("p95_s"))


def latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Mean and p95 latency per endpoint in two-minute windows."""
    return latency_stats(log_rows(spark, base))


def error_rates(log: DataFrame, minutes: int) -> DataFrame:
    s = minutes * 60.0
    g = log.groupBy(F.window("ts", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") >= 500).alias("n_5xx"))
    return g.select(F.lit(minutes).cast("int").alias("window_minutes"), F.col("w.start").alias("window_start"),
                    "n", "n_5xx", (F.col("n_5xx") / F.col("n")).alias("error_ratio"),
                    ((F.col("n_5xx") / s) / F.greatest(F.col("n") / s, F.lit(1.0))).alias("error_rate"),
                    (100.0 * (1 - F.col("n_5xx") / F.col("n"))).alias("availability_pct"))


def error_rate_availability(spark: SparkSession, base: str) -> DataFrame:
    """Server error rate over 2-minute windows and availability over 5-minute windows."""
    log = log_rows(spark, base).select("ts", "status")
    return error_rates(log, 2).unionByName(error_rates(log, 5))


def request_counts(log: DataFrame, minutes: int = 5) -> DataFrame:
    """Requests, server errors and request rate per endpoint and window."""
    g = log.groupBy("endpoint", F.window("ts", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status") >= 500).alias("n_errors"))
    return g.select("endpoint", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_requests", "n_errors", (F.col("n_requests") / (minutes * 60.0)).alias("rate_per_s"))


# --- gauge alerts on request events (batch and streaming) -------------------------------

#: Rules on per-request gauges: name, severity, signal column and threshold.
GAUGE_RULES = [("ConfidenceDrop", "warning"), ("DataDrift", "warning"), ("MissingValues", "warning"),
               ("HighLatency", "warning")]


def gauge_signals(health: DataFrame) -> DataFrame:
    """(rule, key, ts, request_id, value, firing) for every prediction request and gauge rule."""
    latency = F.col("duration_ms") / 1000.0
    rules = F.array(
        F.struct(F.lit("ConfidenceDrop").alias("rule"), (F.col("baseline_confidence") - F.col("confidence")).alias("value"),
                 (F.col("confidence") < F.col("baseline_confidence") - CONFIDENCE_DROP).alias("firing")),
        F.struct(F.lit("DataDrift").alias("rule"), F.col("drift_score").alias("value"),
                 (F.col("drift_score") > DRIFT_LIMIT).alias("firing")),
        F.struct(F.lit("MissingValues").alias("rule"), F.col("missing_ratio").alias("value"),
                 (F.col("missing_ratio") > MISSING_LIMIT).alias("firing")),
        F.struct(F.lit("HighLatency").alias("rule"), latency.alias("value"),
                 (latency > LATENCY_FACTOR * F.col("baseline_latency_s")).alias("firing")))
    x = health.select(F.col("objective").alias("key"), "ts", "request_id", F.explode(rules).alias("r"))
    return x.select("r.rule", "key", "ts", "request_id", "r.value", F.coalesce("r.firing", F.lit(False)).alias("firing"))


def gauge_alerts_batch(signals: DataFrame, hold_seconds: int = 30) -> DataFrame:
    """Alerts fired when a rule stays true over consecutive requests of a key for ``hold_seconds``.

    Runs are found with a lag and a running sum per (rule, key); an alert fires
    at the first request of a run at least ``hold_seconds`` after its start.
    """
    w = Window.partitionBy("rule", "key").orderBy("ts", "request_id")
    s = signals.withColumn("prev", F.lag("firing").over(w))
    s = s.withColumn("start", F.when(F.col("firing") & ~F.coalesce("prev", F.lit(False)), 1).otherwise(0))
    s = s.withColumn("run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    t = s.where(F.col("firing"))
    t = t.withColumn("started_at", F.min("ts").over(Window.partitionBy("rule", "key", "run")))
    held = t.where(F.unix_micros("ts") - F.unix_micros("started_at") >= hold_seconds * 1_000_000)
    first = held.groupBy("rule", "key", "run").agg(F.min("started_at").alias("started_at"),
                                                   F.min("ts").alias("fired_at"))
    return first.select("rule", "key", "started_at", "fired_at")


def _hold_state_fn(hold_seconds: int):
    import pandas as pd
    hold_us = hold_seconds * 1_000_000

    def run(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        start, emitted = (state.get if state.exists else (None, False))
        out = []
        frames = [b for b in batches if len(b)]
        latest_ms = state.getCurrentWatermarkMs()
        if frames:
            pdf = pd.concat(frames).sort_values(["ts", "request_id"])
            for ts, firing in zip(pdf["ts"], pdf["firing"]):
                t_us = int(pd.Timestamp(ts).value // 1000)
                if not firing:
                    start, emitted = None, False
                    continue
                if start is None:
                    start = t_us
                if not emitted and t_us - start >= hold_us:
                    out.append((key[0], key[1], pd.Timestamp(start * 1000, tz="UTC"), pd.Timestamp(ts)))
                    emitted = True
            latest_ms = max(latest_ms, int(pd.Timestamp(pdf["ts"].max()).value // 1_000_000))
        state.update((start, emitted))
        # an idle key expires an hour of event time after its latest request
        state.setTimeoutTimestamp(latest_ms + 3_600_000)
        if out:
            yield pd.DataFrame(out, columns=["rule", "key", "started_at", "fired_at"])
    return run


def gauge_alerts_stream(signals: DataFrame, hold_seconds: int = 30) -> DataFrame:
    """The streaming form of :func:`gauge_alerts_batch`: per (rule, key) state holds the open run.

    Each micro-batch's events are taken in event-time order; idle keys expire
    by event-time timeout, so state stays bounded by the active keys.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout
    return signals.groupBy("rule", "key").applyInPandasWithState(
        _hold_state_fn(hold_seconds), "rule string, key string, started_at timestamp, fired_at timestamp",
        "start long, emitted boolean", "append", GroupStateTimeout.EventTimeTimeout)
