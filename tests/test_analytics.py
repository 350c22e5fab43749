"""Sketches against exact answers, statistics against SQL, the forecast on held-out days."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from wattwise.operators import backtest
from wattwise.plans import reference_sql as sql


def test_backtest_learns_weekdays_and_new_levels_but_not_the_future(spark):
    # Made-up demand: low on Sundays, and twice as high from May on.
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    usage = lambda d: (2.0 if d >= dt.date(2025, 5, 1) else 1.0) * (2.0 if d.weekday() == 6 else 10.0)
    days = spark.createDataFrame([("r", day(n), usage(day(n))) for n in range(600)], "region_name string, day date, usage double")
    run = lambda df: {r.forecast_date: r for r in backtest.demand_forecast_backtest(df, dt.date(2025, 3, 1), dt.date(2025, 6, 30)).collect()}
    got = run(days)
    error = lambda column, month: sum(abs(r[column] - r.actual_usage) for d, r in got.items() if d.month == month)
    assert error("model_forecast", 3) < 0.1 * error("mean_forecast", 3)
    assert error("model_forecast", 6) < 0.5 * error("mean_forecast", 6)
    past = run(days.filter("day < '2025-05-01'"))
    assert all(past[d].model_forecast == r.model_forecast for d, r in got.items() if d < dt.date(2025, 6, 1))
