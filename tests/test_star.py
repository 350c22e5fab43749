"""Dimensions, fact, dashboards and silver jobs against reference SQL in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal, data_root, duck, duck_rows, spark_rows
from wattwise.feeds import ENERGY
from wattwise.operators import star
from wattwise.plans import gold
from wattwise.plans import reference_sql as sql


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_fact_matches_plain_joins(spark, which):
    feed_dir = f"{data_root()}/{which}"
    got = gold.fact_energy_usage(spark, feed_dir)
    want = duck(feed_dir).execute(f"SELECT count(*), sum(energy_usage_kwh), sum(unit_rate), sum(efficiency_ratio) FROM ({sql.FACT_ENERGY_USAGE_SQL})").fetchall()[0]
    have = got.agg(F.count(F.lit(1)), F.sum("energy_usage_kwh"), F.sum("unit_rate"), F.sum("efficiency_ratio")).collect()[0]
    assert_rows_equal([tuple(have)], [tuple(want)])
    if which == "sf0.001":
        assert_rows_equal(spark_rows(got), duck_rows(duck(feed_dir), sql.FACT_ENERGY_USAGE_SQL))


def test_readings_of_a_large_household_are_joined_in_parts(spark, monkeypatch):
    """The rows are made up for the test: one household holds nearly all readings."""
    def table(columns, rows):
        return spark.createDataFrame(rows, "household_id string, " + ", ".join(f"{c} double" for c in columns))

    monkeypatch.setattr(star, "ROWS_PER_PART", 100)
    energy = spark.range(1005).select(
        F.when(F.col("id") < 1000, "large").otherwise("small").alias("household_id"), *[F.lit("a").alias(c) for c in ENERGY.attributes],
        *[F.col("id").cast("double").alias(c) for c in ENERGY.measures], F.timestamp_seconds("id").alias("timestamp"))
    weather = table(star.FACT_WEATHER_COLUMNS, [("large", *[float(n)] * 6) for n in range(3)])
    grid, tariff, device = (table(columns, [("other", *[1.0] * len(columns))]) for columns in (star.FACT_GRID_COLUMNS, star.FACT_TARIFF_COLUMNS, star.FACT_DEVICE_COLUMNS))
    parts = star.large_households(energy, weather, grid, tariff, device)
    assert spark_rows(parts) == [("large", 30)]
    fact = star.fact_energy_usage(energy, weather, grid, tariff, device)
    plain = energy.join(weather, "household_id", "left").select("household_id", "timestamp", "temperature_celsius")
    assert_rows_equal(spark_rows(fact.select(plain.columns)), spark_rows(plain))
