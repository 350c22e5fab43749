"""Plan checks: the jobs stay on scalable operators.

No cartesian product or nested-loop join, no row-at-a-time Python UDF, and the feed
scans read only the columns a job needs.
"""

from __future__ import annotations

import pytest

from wattwise.feeds import ENERGY
from wattwise.plans import households
from wattwise.plans.common import landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_scan_reads_only_needed_columns(spark, sf0001):
    from wattwise.operators.reports import consumption_by_region
    from wattwise.plans.common import cleaned

    plan = _plan(consumption_by_region(cleaned(spark, sf0001, ENERGY)))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "region_name" in read and "energy_usage_kwh" in read
    assert "voltage_reading" not in read and "grid_zone" not in read


def test_intervals_are_not_held_whole_in_memory(spark):
    """An interval of centuries is listed under thousands of months, however small it looks."""
    from wattwise.operators.asof import join_intervals

    events = spark.createDataFrame([("h", "2024-05-01 10:00:00"), (None, None)], "household_id string, at string").selectExpr("household_id", "CAST(at AS timestamp) AS at")
    held = spark.sql("SELECT 'h' AS household_id, timestamp'1600-01-01' AS valid_from, CAST(NULL AS timestamp) AS valid_to, 7 AS rate")
    priced = join_intervals(events, held, "household_id", "at", ["rate"])
    assert sorted((r.household_id or "", r.rate) for r in priced.collect()) == [("", None), ("h", 7)]
    assert "BroadcastHashJoin" not in _plan(priced)


def test_hashes_tell_values_apart_as_grouping_does(spark):
    from wattwise.functions.hashing import values_hashes

    rows = spark.sql("SELECT * FROM VALUES ('x', NULL, 0D), (NULL, 'x', 0D), (NULL, 'x', -0D), ('x', '', 0D), (NULL, NULL, double('NaN')), (NULL, NULL, double('NaN')), (NULL, NULL, NULL) AS t(a, b, c)")
    assert rows.select(*values_hashes(["a", "b", "c"])).distinct().count() == rows.distinct().count() == 5


def test_copies_of_readings_are_found_without_moving_unused_columns(spark, sf0001):
    moved = [line for line in _plan(households.peak_demand_shares(spark, sf0001)).split("\n") if "Exchange hashpartitioning" in line]
    assert moved and not any("region_name" in line for line in moved)


def test_readings_are_not_written_as_text_to_find_copies(spark, sf0001):
    from wattwise.streaming.alerts import usage_rows

    plan = _plan(usage_rows(landed(spark, sf0001, ENERGY)))
    assert "xxhash64" in plan and "to_json" not in plan and "StructsToJson" not in plan
