"""Completed route requests, the retraining plan and outlook shares on small tables."""

import datetime as dt
import random

import pytest
from citylens.plans.retraining import retraining_plan


def test_models_are_retrained_when_old_or_poor(spark):
    now, old = dt.datetime(2026, 1, 19, 12), "20260101T120000Z"
    log = [(1, "1", "20260112T120000Z"), (2, "1", old), (3, "2", "20260118T000000Z"), (4, "2", None), (5, "3", "v7"), (6, None, "20260119T000000Z")]
    log = spark.createDataFrame([(i, now - dt.timedelta(minutes=60 - 10 * i), o, v) for i, o, v in log], "request_id long, ts timestamp, objective string, model_version string")
    verdicts = [(1, 1, True), (2, 1, False), (3, 2, False), (4, 3, True), (5, 3, None), (6, 77, False), (7, 4, False)]
    rows = retraining_plan(log, spark.createDataFrame(verdicts, "feedback_id long, request_id long, correct boolean")).orderBy("objective").collect()
    assert [tuple(r) for r in rows] == [("1", "20260112T120000Z", 7.0, 2, 0.5, False, True, True), ("2", "20260118T000000Z", 1.5, 1, 1.0, False, False, False),
                                        ("3", "v7", None, 0, None, True, False, True), ("4", None, None, 0, None, True, False, True)]
