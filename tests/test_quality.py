"""Data-quality jobs against reference SQL, and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal, spark_rows
from wattwise.feeds import GRID
from wattwise.operators import monitoring
from wattwise.operators.cleanse import standardize_text
from wattwise.plans import reference_sql as sql
from wattwise.plans.common import landed


def test_standardize_is_idempotent_and_merges_variants(spark):
    rows = [("  northfield ",), ("NORTHFIELD",), ("North   field",), ("   ",), (None,), ("straße",)]
    df = spark.createDataFrame(rows, "region_name string")
    once = standardize_text(df, ["region_name"])
    twice = standardize_text(once, ["region_name"])
    got = [r[0] for r in once.collect()]
    assert got == ["NORTHFIELD", "NORTHFIELD", "NORTH FIELD", None, None, "STRASSE"]
    assert [r[0] for r in twice.collect()] == got


def test_later_landed_rows_leave_earlier_days_alone(spark, odd_dir):
    rows = landed(spark, odd_dir, GRID)
    cut = rows.agg(F.percentile_approx("landed_at", 0.5)).first()[0].date()
    until = lambda df: spark_rows(monitoring.quality_alerts(monitoring.daily_quality(df, GRID)).filter(F.col("landing_date") <= F.lit(cut)))
    assert_rows_equal(until(rows.filter(F.to_date("landed_at") <= F.lit(cut))), until(rows))
