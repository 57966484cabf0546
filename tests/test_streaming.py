import datetime as dt
import math

import pytest
from citylens.sources.predictions import PredictionTable
from citylens.sources.warehouse import SCHEMAS
from citylens.streaming.jobs import count_requests_stream, ingest_api_log
from citylens.plans.monitoring import request_counts


def fact_rows():
    rows = []
    for i in range(60):
        rows.append(dict(circulation_id=i, fk_trafic=1, fk_zone=1 + i % 3, fk_time=float(1 + i % 4), segment_id=1,
                         line_id=1, stop_from=1, stop_to=2, vitesse=[30.0, float("nan"), float("inf"), 12.5][i % 4],
                         temps_trajet_min=None if i % 7 == 0 else float(i), congestion_index=None if i % 11 == 0 else i % 9,
                         loaded_at=dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)))
    return rows


def time_rows():
    return [dict(time_id=t, annee=2023 + t // 3, mois=t, jour=1, heure="08:00:00", periode="matin", date=dt.date(2023, t, 1))
            for t in (1, 2, 3)] + [dict(time_id=1, annee=2023, mois=1, jour=1, heure="08:00:00", periode="MATIN",
                                        date=dt.date(2023, 1, 1))]


def close_rows(a, b):
    a, b = sorted(map(tuple, a)), sorted(map(tuple, b))
    return len(a) == len(b) and all(
        all(x == y or (isinstance(x, float) and math.isclose(x, y)) for x, y in zip(r, s)) for r, s in zip(a, b))


def test_api_log_ingest_and_counts(spark, tmp_path):
    base = str(tmp_path / "wh")
    t0 = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    rows = [dict(request_id=i, ts=t0 + dt.timedelta(minutes=i % 17, seconds=i), method="POST",
                 endpoint=["/predict/1", "/health"][i % 2], status=[200, 500, 200, 503][i % 4], duration_ms=100.0,
                 objective=None, model_version="v1", input_json="{}", output_json=None) for i in range(50)]
    folder = f"{base}/api_log.parquet"
    spark.createDataFrame(rows[:30], SCHEMAS["api_log"]).coalesce(1).write.parquet(folder)
    root = str(tmp_path / "ingest")
    ingest_api_log(spark, base, f"{root}/t", f"{root}/cp")
    croot = str(tmp_path / "counts")
    count_requests_stream(spark, base, croot)
    # a late delivery with repeats of earlier requests
    spark.createDataFrame(rows[20:], SCHEMAS["api_log"]).coalesce(1).write.mode("append").parquet(folder)
    ingest_api_log(spark, base, f"{root}/t", f"{root}/cp")
    ingest_api_log(spark, base, f"{root}/t", f"{root}/cp")
    out = spark.read.parquet(f"{root}/t")
    assert out.count() == 50 and out.select("request_id").distinct().count() == 50
    table = count_requests_stream(spark, base, croot)
    got = table.read(spark).select("endpoint", "window_start", "window_end", "n_requests", "n_errors", "rate_per_s")
    want = request_counts(spark.createDataFrame(rows, SCHEMAS["api_log"]), 5)
    assert close_rows(got.collect(), want.collect())


def test_prediction_upsert_keeps_created_and_window(spark, tmp_path):
    path = str(tmp_path / "pred")
    t1, t2 = dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 2, 8)
    rows = [(dt.date(y, 3, 1), 1, "bus", "Zone", float(y)) for y in (2026, 2027, 2029, 2030)]
    schema = "pred_date date, zone_id long, mode_transport string, zone_name string, co2_kg_predite double"
    table = PredictionTable(path, "co2_kg_predite")
    table.upsert(spark.createDataFrame(rows, schema), t1)
    first = sorted(table.read(spark).collect())
    table.upsert(spark.createDataFrame(rows, schema), t1)   # re-running the batch changes nothing
    assert sorted(table.read(spark).collect()) == first
    table.upsert(spark.createDataFrame([(d, z, m, n, v + 1) for d, z, m, n, v in rows], schema), t2)
    final = {r["pred_date"]: r for r in table.read(spark).collect()}
    assert set(final) == {dt.date(2027, 3, 1), dt.date(2029, 3, 1)}
    assert all(r["created_at"] == t1 and r["co2_kg_predite"] == r["annee"] + 1 for r in final.values())


def test_gauge_alerts_stream_equals_batch(spark, tmp_path):
    from citylens.plans.monitoring import gauge_alerts_batch, gauge_signals, health_rows
    from citylens.streaming.jobs import gauge_alerts_streaming
    base = str(tmp_path / "wh")
    t0 = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    # made-up prediction requests: risk responses whose confidence dips for a while, then recovers
    rows = []
    for i in range(40):
        p = 0.55 if 5 <= i < 20 else 0.95
        rows.append(dict(request_id=i, ts=t0 + dt.timedelta(seconds=10 * i), method="POST", endpoint="/predict/3",
                         status=200, duration_ms=100.0, objective="3", model_version="v1",
                         input_json='{"zone_id": 1001, "year": 2026, "month": 1}',
                         output_json='{"prediction": 1, "probability": %s}' % p))
    folder = f"{base}/api_log.parquet"
    spark.createDataFrame(rows[:25], SCHEMAS["api_log"]).coalesce(1).write.parquet(folder)
    root = str(tmp_path / "alerts")
    gauge_alerts_streaming(spark, base, root)
    spark.createDataFrame(rows[25:], SCHEMAS["api_log"]).coalesce(1).write.mode("append").parquet(folder)
    got = gauge_alerts_streaming(spark, base, root).collect()
    want = gauge_alerts_batch(gauge_signals(health_rows(spark, base))).collect()
    key = lambda r: (r["rule"], r["key"], r["started_at"])
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    assert any(r["rule"] == "ConfidenceDrop" for r in want)
