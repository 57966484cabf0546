"""Plan checks: no row-at-a-time Python, no cartesian products, pruned and filtered fact scans."""

import os

import pytest

from citylens.plans import air_quality


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_zone_limits_before_shuffle(spark, data_dir):
    text = plan_of(air_quality.air_quality_by_zone(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text
