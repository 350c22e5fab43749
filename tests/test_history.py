"""History, upsert, SCD2, snapshot and upkeep jobs."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import  spark_rows
from wattwise.feeds import TARIFF
from wattwise.operators import history, upkeep
from wattwise.operators.asof import as_of_join
from wattwise.plans import reference_sql as sql


def test_clustering_keeps_null_households_in_one_file(spark, tmp_dir):
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.concat(F.lit("h"), F.col("id") % 7)).alias("k"), "id")
    upkeep.cluster_by_key(rows, f"{tmp_dir}/t", "k", 12, ["id"])
    with_nulls = spark.read.parquet(f"{tmp_dir}/t").filter("k IS NULL").select(F.input_file_name()).distinct().count()
    assert (with_nulls, spark.read.parquet(f"{tmp_dir}/t").count()) == (1, 4000)


def test_events_after_the_last_record_take_the_open_one(spark):
    # Rates made up for the test: one changes in January, and nothing lands afterwards.
    day = lambda y, m, d: dt.datetime(y, m, d)
    records = spark.createDataFrame([("h", day(2024, 1, 5), 1.0), ("h", day(2024, 1, 20), 2.0)], "k string, landed timestamp, rate double")
    events = spark.createDataFrame([("h", day(2023, 12, 1)), ("h", day(2024, 1, 6)), ("h", day(2025, 7, 1)), ("h", None), ("x", day(2024, 1, 6))], "k string, at timestamp")
    got = {(r.k, r.at): r.rate for r in as_of_join(events, records, "k", "at", "landed", "rate").collect()}
    assert got == {("h", day(2023, 12, 1)): None, ("h", day(2024, 1, 6)): 1.0, ("h", day(2025, 7, 1)): 2.0, ("h", None): None, ("x", day(2024, 1, 6)): None}


def _brute_scd2(pdf: pd.DataFrame) -> list[tuple]:
    """Batch-by-batch replay over all households, written independently of the library."""
    tracked = ["household_id", *TARIFF.attributes, *TARIFF.measures]

    def key(row):
        return tuple("<null>" if v is None else v for v in row)

    versions: list[list] = []
    for (_, _), grp in pdf.sort_values(["landed_at", "source_file"]).groupby(["landed_at", "source_file"], sort=False):
        at = grp["landed_at"].iloc[0]
        for hh, rows in grp.groupby("household_id", sort=False):
            batch = {key(r): r for r in rows[tracked].itertuples(index=False, name=None)}
            cur = [v for v in versions if v[0][0] == hh and v[3]]
            cur_keys = {key(v[0]) for v in cur}
            if all(k in cur_keys for k in batch):
                continue
            for v in cur:
                if key(v[0]) not in batch:
                    v[2], v[3] = at, False
            for k, r in batch.items():
                if k not in cur_keys:
                    versions.append([r, at, None, True])
    return [tuple(r) + (a, b, c) for r, a, b, c in versions]


def test_scd2_closes_changed_versions(spark):
    t0, t1, t2 = (dt.datetime(2025, 1, d) for d in (1, 8, 15))
    # Invented tariff rows: a plan change, then a repeat of the new plan.
    rows = [("h1", "A", 1.0, "f0", t0), ("h1", "B", 1.0, "f1", t1), ("h1", "B", 1.0, "f2", t2), ("h2", None, None, "f1", t1)]
    df = spark.createDataFrame(rows, "household_id string, tariff_plan_type string, unit_rate double, source_file string, landed_at timestamp")
    out = history.scd2_versions(df, ["household_id"], ["tariff_plan_type", "unit_rate"])
    got = sorted(spark_rows(out), key=lambda r: (r[0], r[3]))
    assert got == [("h1", "A", 1.0, t0, t1, False), ("h1", "B", 1.0, t1, None, True), ("h2", None, None, t1, None, True)]
