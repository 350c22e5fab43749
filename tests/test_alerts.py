"""Monthly usage alerts over a landing folder that fills up."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_rows_equal, spark_rows
from wattwise.feeds import ENERGY
from wattwise.streaming import alerts

COLUMNS = ["household_id", *ENERGY.attributes, *ENERGY.measures, "timestamp", "source_file"]


def test_a_household_is_warned_once(spark, tmp_dir, monkeypatch):
    def land(day, *readings):
        # Made-up readings: household, time and usage.
        rows = [{**dict.fromkeys(COLUMNS), "household_id": h, "timestamp": t, "energy_usage_kwh": u, "source_file": f"f{day}"} for h, t, u in readings]
        df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in COLUMNS)).selectExpr("*", f"timestamp'2025-03-{day:02d} 00:00:00' AS landed_at")
        df.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/landing")
        return df.schema

    run = lambda: spark_rows(alerts.monthly_usage_alerts(spark, f"{tmp_dir}/landing", schema, f"{tmp_dir}/out", f"{tmp_dir}/ck"))
    first = [("a", "01-03-2025 10:00", "6"), ("b", "01-03-2025 10:00", "10"), ("c", "01-03-2025 10:00", "NaN"), (None, "01-03-2025 10:00", "99")]
    schema = land(5, *first)
    assert run() == []
    land(6, *first)  # The same readings sent again.
    assert run() == []
    land(7, (" A ", "02-03-2025 10:00", "3"), ("a", "28-02-2025 10:00", "11"))
    land(8, ("a", "02-03-2025 11:00", "2"), ("a", "02-03-2025 12:00", "1"))
    with monkeypatch.context() as patch:
        patch.setattr(alerts, "DONE_SCHEMA", "broken")
        with pytest.raises(Exception):
            run()
    want = [("A", dt.date(2025, 2, 1), dt.datetime(2025, 3, 7), 11.0), ("A", dt.date(2025, 3, 1), dt.datetime(2025, 3, 8), 12.0)]
    assert_rows_equal(run(), want)
    land(9, ("a", "02-03-2025 15:00", "50"), ("b", "02-03-2025 15:00", "0.5"))
    want.append(("B", dt.date(2025, 3, 1), dt.datetime(2025, 3, 9), 10.5))
    assert_rows_equal(run(), want)
    assert_rows_equal(run(), want)
