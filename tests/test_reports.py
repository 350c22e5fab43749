"""Gold summaries and reports against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_rows_equal, duck, duck_rows, spark_rows
from wattwise.plans import gold
from wattwise.plans import reference_sql as sql

CASES = [
    (gold.daily_energy_summary, sql.DAILY_ENERGY_SUMMARY_SQL, True),
    (gold.monthly_energy_summary, sql.MONTHLY_ENERGY_SUMMARY_SQL, True),
    (gold.yearly_energy_summary, sql.YEARLY_ENERGY_SUMMARY_SQL, True),
    (gold.energy_kpi, sql.ENERGY_KPI_SQL, False),
    (gold.consumption_by_region, sql.CONSUMPTION_BY_REGION_SQL, False),
    (gold.consumption_by_city, sql.CONSUMPTION_BY_CITY_SQL, False),
    (gold.consumption_by_household, sql.CONSUMPTION_BY_HOUSEHOLD_SQL, False),
    (gold.tariff_comparison, sql.TARIFF_COMPARISON_SQL, False),
    (gold.energy_cost_analysis, sql.ENERGY_COST_ANALYSIS_SQL, False),
    (gold.preview_rows, sql.PREVIEW_ROWS_SQL, True),
    (gold.region_monthly_consumption, sql.REGION_MONTHLY_CONSUMPTION_SQL, False),
    (gold.hourly_load_profile, sql.HOURLY_LOAD_PROFILE_SQL, False),
    (gold.top_households_by_usage, sql.TOP_HOUSEHOLDS_BY_USAGE_SQL, True),
    (gold.household_monthly_cost, sql.HOUSEHOLD_MONTHLY_COST_SQL, False),
    (gold.peak_hour_by_region, sql.PEAK_HOUR_BY_REGION_SQL, False),
    (gold.household_daily_load_shape, sql.HOUSEHOLD_DAILY_LOAD_SHAPE_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, query, ordered, which):
    from tests.conftest import data_root

    feed_dir = f"{data_root()}/{which}"
    got = spark_rows(job(spark, feed_dir))
    want = duck_rows(duck(feed_dir), query)
    assert_rows_equal(got, want, ordered=ordered)
