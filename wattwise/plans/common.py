"""Helpers shared by the jobs: reading feeds, cleaning them, materializing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattwise.feeds import Feed
from wattwise.operators.cleanse import clean, silver
from wattwise.session import new_workspace, prepare
from wattwise.sources.landed import scan_feed


def start(spark: SparkSession) -> SparkSession:
    return prepare(spark)


def landed(spark: SparkSession, feed_dir: str, feed: Feed) -> DataFrame:
    """The landed rows of a feed, every column as received."""
    return scan_feed(spark, feed_dir, feed)


def cleaned(spark: SparkSession, feed_dir: str, feed: Feed) -> DataFrame:
    """Silver rows of a feed without surrogate key and stamp (what gold reads)."""
    return clean(landed(spark, feed_dir, feed), feed)


def silver_rows(spark: SparkSession, feed_dir: str, feed: Feed, run_ts: dt.datetime | None = None) -> DataFrame:
    """The full silver table of a feed, keyed and stamped."""
    return silver(landed(spark, feed_dir, feed), feed, run_ts)


def materialize(df: DataFrame, path: str, order_by: list[str] | None = None) -> DataFrame:
    """Write a table (overwrite) and return it read back, re-sorted when it has an order."""
    df.write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.orderBy(*order_by) if order_by else out


def workspace(spark: SparkSession, label: str, work_dir: str | None = None) -> str:
    """The folder a job run writes its tables into: `work_dir`, or a fresh one."""
    return work_dir.rstrip("/") if work_dir else new_workspace(spark, label)
