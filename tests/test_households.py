"""Household jobs against their reference SQL, plain replays and their laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal, data_root, duck, duck_rows, spark_rows
from wattwise.feeds import ENERGY, TARIFF
from wattwise.operators import households
from wattwise.plans import household_sql as sql
from wattwise.plans import households as jobs
from wattwise.plans.common import cleaned

CASES = [
    (jobs.unusual_readings, sql.UNUSUAL_READINGS_SQL),
    (jobs.meter_reporting_gaps, sql.METER_REPORTING_GAPS_SQL),
    (jobs.household_daily_mart, sql.HOUSEHOLD_DAILY_MART_SQL),
    (jobs.billing_reconciliation, sql.BILLING_RECONCILIATION_SQL),
    (jobs.grid_feeder_load, sql.GRID_FEEDER_LOAD_SQL),
    (jobs.peak_demand_shares, sql.PEAK_DEMAND_SHARES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, query, which):
    feed_dir = f"{data_root()}/{which}"
    assert_rows_equal(spark_rows(job(spark, feed_dir)), duck_rows(duck(feed_dir), query))


def test_segments_are_whole_and_near_their_centres(spark, sf001):
    got = {r.household_id: r.segment for r in jobs.household_load_segments(spark, sf001).collect()}
    profiles = {r[0]: np.array(r[1:]) for r in households.load_profiles(cleaned(spark, sf001, ENERGY)).collect()}
    assert got.keys() == profiles.keys() and set(got.values()) == set(range(5))
    centres = np.stack([np.mean([p for h, p in profiles.items() if got[h] == s], axis=0) for s in range(5)])
    near = [np.linalg.norm(centres - p, axis=1) for p in profiles.values()]
    assert np.mean([d[s] <= d.min() + 1e-12 for d, s in zip(near, got.values())]) >= 0.95


def test_segments_of_few_or_no_profiles(spark):
    # Made-up profiles: many equal households and two others.
    rows = [(f"h{i}", *[float(h == (i if i < 2 else 5)) for h in range(24)]) for i in range(40)]
    profiles = spark.createDataFrame(rows, "household_id string, " + ", ".join(f"h{h} double" for h in range(24)))
    assert sorted(Counter(r.segment for r in households.segment_households(profiles, 5).collect()).values()) == [1, 1, 38]
    assert households.segment_households(profiles.limit(0), 5).count() == 0


def test_a_file_sent_again_changes_no_bill(spark, sf0001):
    energy, tariff = (cleaned(spark, sf0001, f) for f in (ENERGY, TARIFF))
    again = lambda df: df.union(df.withColumns({"source_file": F.lit("sent again"), "landed_at": F.col("landed_at") + F.expr("INTERVAL 9 DAY")}))
    bill = lambda e, t: spark_rows(households.billing_reconciliation(e, t, (ENERGY, TARIFF)))
    assert_rows_equal(bill(again(energy), again(tariff)), bill(energy, tariff))
