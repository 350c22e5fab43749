"""Household jobs: unusual readings, silent meters, daily marts, bills, tariff changes, feeders and load segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattwise.feeds import ENERGY, GRID, TARIFF, WEATHER
from wattwise.operators import households, history
from wattwise.plans.common import cleaned, materialize, start, workspace
from wattwise.plans.history import BATCH_ORDER, TRACKED


def unusual_readings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Readings far outside their household's usual usage, to find faulty meters and surges."""
    start(spark)
    return households.unusual_readings(cleaned(spark, feed_dir, ENERGY))


def meter_reporting_gaps(spark: SparkSession, feed_dir: str, min_gap: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Long stretches in which a household's meter sent no valid reading, for field service."""
    start(spark)
    return households.meter_reporting_gaps(cleaned(spark, feed_dir, ENERGY), min_gap)


def household_load_segments(spark: SparkSession, feed_dir: str, k: int = 5, work_dir: str | None = None) -> DataFrame:
    """Households grouped by the shape of their daily load, whatever their usage."""
    start(spark)
    profiles = households.load_profiles(cleaned(spark, feed_dir, ENERGY))
    return households.segment_households(materialize(profiles, f"{workspace(spark, 'household_load_segments', work_dir)}/gold/load_profiles"), k)


def household_daily_mart(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each household's daily usage beside the day's weather and tariff, without multiplied rows."""
    start(spark)
    feeds = (ENERGY, WEATHER, TARIFF)
    mart = households.household_daily_mart(*[cleaned(spark, feed_dir, f) for f in feeds], feeds)
    return materialize(mart, f"{workspace(spark, 'household_daily_mart', work_dir)}/gold/household_daily_mart")


def billing_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Units each household was billed beside what its meter recorded between bills."""
    start(spark)
    feeds = (ENERGY, TARIFF)
    return households.billing_reconciliation(*[cleaned(spark, feed_dir, f) for f in feeds], feeds)


def tariff_change_impact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each household's mean usage before and after every change of its tariff version."""
    start(spark)
    versions = history.scd2_versions(cleaned(spark, feed_dir, TARIFF), ["household_id"], TRACKED[1:], "landed_at", BATCH_ORDER)
    return households.tariff_change_impact(cleaned(spark, feed_dir, ENERGY), versions)


def grid_feeder_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily energy drawn through each feeder line against its capacity, to find overloaded feeders."""
    start(spark)
    return households.grid_feeder_load(cleaned(spark, feed_dir, ENERGY), cleaned(spark, feed_dir, GRID))


def peak_demand_shares(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every household's share in the hour of highest demand of each month."""
    start(spark)
    return households.peak_demand_shares(cleaned(spark, feed_dir, ENERGY), ENERGY)
