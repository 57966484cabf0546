"""Rows that production data has and the sample tables lack."""

import datetime as dt
import random

import numpy as np
import pytest

from citylens.plans import monitoring, quality, routes
from citylens.plans.staging import LoadSpec, merge_staged


def test_null_keys_are_loaded_once(spark):
    staged = spark.createDataFrame([(1, None, 5.0), (2, 3, 6.0)], "zone_id long, crime_id long, volume double")
    spec = LoadSpec("facts", ["zone_id", "crime_id"], "ignore")
    merged, first = merge_staged(staged.limit(0), staged, spec)
    again, second = merge_staged(merged, staged, spec)
    assert first.first()["inserted"] == 2 and second.first()["inserted"] == 0 and again.count() == 2


def test_latency_of_requests_that_took_no_time(spark):
    log = spark.createDataFrame([("/predict/1", dt.datetime(2026, 1, 5), 0.0)], "endpoint string, ts timestamp, duration_ms double")
    assert monitoring.latency_stats(log).first()["p95_s"] == 0.0


def test_null_profile_of_an_empty_table(spark, tables):
    write, base = tables
    write("dim_zone", [])
    rows = quality.null_profile(spark, base, ["dim_zone"]).collect()
    assert len(rows) == 6 and all(r["null_pct"] is None for r in rows)


def test_clusters_with_one_centroid(spark):
    points = spark.createDataFrame([(0, -1.0), (0, 1.0), (1, -2.0), (1, 2.0)], "label int, x double")
    assert routes.davies_bouldin(points, "label", ["x"]).first()[0] == float("inf")
