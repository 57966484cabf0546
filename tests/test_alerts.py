"""Sustained alerts of the stored log and of a stream of it, against a walk through time."""

import datetime as dt
import random

import pytest

from citylens.plans.alerts import HOLD, RULES, alert_episodes, sustained_alerts
from citylens.sources.warehouse import SCHEMAS
from citylens.streaming.jobs import sustained_alert_stream

T0 = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)


def second(t):
    return None if t is None else int(t.replace(tzinfo=dt.timezone.utc).timestamp()) if t.tzinfo is None else int(t.timestamp())


def expected(signals, now):
    """Step through every second of each rule and key."""
    out = set()
    for pair in {(s[0], s[1]) for s in signals}:
        own = {s[2]: s for s in signals if (s[0], s[1]) == pair}
        start, firing, until = None, False, None
        for t in range(min(own), now + 1):
            if t in own:
                firing, until = own[t][3], None if own[t][4] is None else t + own[t][4]
            true = firing and (until is None or t < until)
            if start is not None and not true:
                if t > start + HOLD:
                    out.add((*pair, start, t))
                start = None
            if true and start is None:
                start = t
        if start is not None and start + HOLD <= now:
            out.add((*pair, start, None))
    return out


def test_episodes_equal_a_walk_through_time(spark):
    draw = random.Random(6)
    signals = [("DataDrift", "2", 100, True, None), ("HighErrorRate", "all", 1000, False, 10)]
    for rule, lasts in (("HighLatencyP95", 10), ("MissingValues", None)):
        for key in "abc":
            firing = False
            for tick in range(0, 900, 10):
                firing = firing if draw.random() < 0.8 else not firing
                if draw.random() < 0.9:
                    signals.append((rule, key, tick, firing, lasts))
    table = spark.createDataFrame(signals, "rule string, key string, tick long, firing boolean, lasts int").selectExpr(
        "rule", "key", "timestamp_seconds(tick) tick", "firing", "lasts")
    rows = alert_episodes(table).selectExpr("rule", "key", "unix_seconds(started_at)", "unix_seconds(resolved_at)", "unix_seconds(fired_at) fired", "severity").collect()
    assert {tuple(r)[:4] for r in rows} == expected(signals, 1000) and len(rows) > 10
    assert all(r["fired"] == r[2] + HOLD and r["severity"] == RULES[r["rule"]][0] for r in rows)


@pytest.fixture
def service(spark, tmp_path):
    """Made-up requests and verdicts with a slow endpoint, failures, and a model that drifts, doubts and errs for a while."""
    requests, verdicts, draw = [], [], random.Random(3)
    for n in range(1500):
        at = 4 * n + draw.random()
        bad = 1500 < at < 2400
        endpoint = draw.choice(["/predict/3", "/predict/2", "/health"])
        risk, routes = endpoint == "/predict/3", endpoint == "/predict/2"
        requests.append(dict(request_id=n, ts=T0 + dt.timedelta(seconds=at), method="POST", endpoint=endpoint, status=500 if bad and n % 2 else 200,
                             duration_ms=2500.0 if bad and routes else 80.0, objective="3" if risk else "2" if routes else None, model_version="v1",
                             input_json='{"vitesse": %s, "temps_trajet_min": 9, "congestion_index": 3}' % (900 if bad else 40) if routes else '{"zone_id": 1001}',
                             output_json='{"probability": %s}' % (0.52 if bad else 0.97) if risk else None))
        if risk:
            verdicts.append(dict(feedback_id=n, request_id=n, observed_at=T0 + dt.timedelta(seconds=60 * n), correct=n > 700))
    # one late row of each closes every window before it
    end = dict(requests[0], request_id=9999, ts=T0 + dt.timedelta(days=4), objective=None, endpoint="/metrics")
    base, draw = str(tmp_path / "log"), random.Random(1)

    def write(name, rows, last):
        rows = rows + rows[5:25]
        halves = rows[:len(rows) // 2], rows[len(rows) // 2:]
        for part in halves:
            draw.shuffle(part)
        return [lambda part=part: spark.createDataFrame(part, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")
                for part in (*halves, [last])]
    last = dict(feedback_id=9999, request_id=-1, observed_at=T0 + dt.timedelta(days=4), correct=True)
    return base, list(zip(write("api_log", requests, end), write("prediction_feedback", verdicts, last)))


def test_stream_with_restarts_equals_batch(spark, service, tmp_path):
    base, deliveries = service
    for delivery in deliveries:
        for write in delivery:
            write()
        streamed = sustained_alert_stream(spark, base, str(tmp_path / "alerts"))
    want = {tuple(r) for r in sustained_alerts(spark, base).collect()}
    settled = {r for r in want if second(r[4]) < second(T0) + 3 * 86400}
    assert {r[0] for r in settled} == set(RULES)
    assert {r[2] for r in settled if r[0] == "HighLatencyP95"} == {"/predict/2"}
    assert {tuple(r) for r in streamed.collect()} == settled
