"""Table writers and small operators: schema rules, swaps, duplicates, watermarks."""

from __future__ import annotations

import os

import datetime as dt

import pytest

from wattwise.operators import history, reports
from wattwise.sources import tables


def test_append_refuses_new_columns_and_evolve_admits_them(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    tables.sink_overwrite(spark.createDataFrame([("a", 1)], "k string, v int"), path)
    with pytest.raises(tables.SchemaConflict):
        tables.sink_append(spark.createDataFrame([("b", 2, "x")], "k string, v int, extra string"), path)
    tables.sink_append_evolve(spark.createDataFrame([("b", 2, "x")], "k string, v int, extra string"), path)
    got = sorted(tuple(r) for r in tables.read_table(spark, path).select("k", "v", "extra").collect())
    assert got == [("a", 1, None), ("b", 2, "x")]
    with pytest.raises(tables.SchemaConflict):
        tables.sink_append_evolve(spark.createDataFrame([("c", "3")], "k string, v string"), path)


def test_overwrite_evolve_keeps_old_columns_and_swaps_after_write(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    tables.sink_overwrite(spark.createDataFrame([("a", 1, "old")], "k string, v int, note string"), path)
    tables.sink_overwrite_evolve(spark.createDataFrame([("b", 2, 7)], "k string, v int, n int"), path, f"{tmp_dir}/stage")
    df = spark.read.parquet(path)
    assert set(df.columns) == {"k", "v", "note", "n"}
    assert [tuple(r) for r in df.select("k", "v", "note", "n").collect()] == [("b", 2, None, 7)]
    assert spark.read.parquet(f"{path}.previous-0").count() == 1


def test_merge_upsert_replaces_keys_and_is_idempotent(spark):
    target = spark.createDataFrame([("h1", 1.0), ("h1", 2.0), ("h2", 3.0)], "household_id string, rate double")
    batch = spark.createDataFrame([("h1", 9.0), ("h3", 4.0)], "household_id string, rate double")
    once = history.merge_upsert(target, batch, ["household_id"])
    twice = history.merge_upsert(once, batch, ["household_id"])
    want = [("h1", 9.0), ("h2", 3.0), ("h3", 4.0)]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_preview_orders_nulls_first_and_keeps_copies(spark):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3), ("a", 3)], "k string, v int")
    assert [tuple(r) for r in reports.preview_rows(df, 3, ["k"]).collect()] == [(None, 1), ("a", 3), ("a", 3)]


def test_feeds_read_the_union_of_their_files_columns(spark, tmp_dir):
    from wattwise.feeds import TARIFF
    from wattwise.sources.landed import scan_feed

    path = f"{tmp_dir}/{TARIFF.table}.parquet"
    spark.createDataFrame([("h1", "1")], "household_id string, unit_rate string").write.mode("append").parquet(path)
    spark.createDataFrame([("h2", "2", "x")], "household_id string, unit_rate string, new_column string").write.mode("append").parquet(path)
    got = {r.household_id: r.new_column for r in scan_feed(spark, tmp_dir, TARIFF).collect()}
    assert got == {"h1": None, "h2": "x"}


def test_numbers_are_trimmed_of_all_white_space(spark):
    from wattwise.functions.parsing import decimal_or_null

    df = spark.createDataFrame([("\t1.5 ",), ("\n2\r\n",), ("1 5",)], "v string")
    assert [r[0] for r in df.select(decimal_or_null("v")).collect()] == [1.5, 2.0, None]


def test_csv_columns_are_matched_by_name(spark, tmp_dir):
    from wattwise.sources.landed import scan_csv, text_schema

    os.makedirs(f"{tmp_dir}/month=1 %2F")
    for name, text in {"a.csv": 'x,y,landed_at\n 1 ,"p,""q""",2024-01-01T00:00:00.000001Z\n', "month=1 %2F/b.csv": "y,x\né,2\n,3\n", "c.csv": "x\n4\n"}.items():
        with open(f"{tmp_dir}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    got = scan_csv(spark, tmp_dir, text_schema(["x", "y", "landed_at"])).collect()
    assert sorted((r.x, r.y, r.landed_at and r.landed_at.microsecond) for r in got) == sorted([(" 1 ", 'p,"q"', 1), ("2", "é", None), ("3", None, None), ("4", None, None)], key=lambda r: r[0])
