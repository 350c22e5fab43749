"""Gold jobs: summaries, KPIs and reports over the cleaned feeds, materialized as tables.

Each job reads the landed feed tables from `feed_dir`, cleans them as silver does,
computes its table and writes it under `work_dir` (a fresh folder in the session's
checkpoint folder when not given). It returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattwise.feeds import DEVICE, ENERGY, GRID, TARIFF, WEATHER
from wattwise.operators import reports, star
from wattwise.plans.common import cleaned, landed, materialize, silver_rows, start, workspace


def _gold(spark: SparkSession, name: str, df: DataFrame, work_dir: str | None, order_by=None) -> DataFrame:
    path = f"{workspace(spark, name, work_dir)}/gold/{name}"
    return materialize(df, path, order_by)


def daily_energy_summary(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Households, usage, peak demand and consumption per calendar date of reading."""
    start(spark)
    df = reports.daily_energy_summary(cleaned(spark, feed_dir, ENERGY))
    return _gold(spark, "daily_energy_summary", df, work_dir, ["consumption_date"])


def monthly_energy_summary(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Households, usage, peak demand and consumption per year and month."""
    start(spark)
    df = reports.monthly_energy_summary(cleaned(spark, feed_dir, ENERGY))
    return _gold(spark, "monthly_energy_summary", df, work_dir, ["year", "month"])


def yearly_energy_summary(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Households, usage, peak demand and consumption per year."""
    start(spark)
    df = reports.yearly_energy_summary(cleaned(spark, feed_dir, ENERGY))
    return _gold(spark, "yearly_energy_summary", df, work_dir, ["year"])


def energy_kpi(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """One row of eight headline KPIs over all cleaned readings."""
    start(spark)
    df = reports.energy_kpi(cleaned(spark, feed_dir, ENERGY))
    return _gold(spark, "energy_kpi", df, work_dir)


def consumption_by_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Households, total, mean usage and peak demand per region."""
    start(spark)
    return reports.consumption_by_region(cleaned(spark, feed_dir, ENERGY))


def consumption_by_city(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Households, total, mean usage and peak demand per region and city."""
    start(spark)
    return reports.consumption_by_city(cleaned(spark, feed_dir, ENERGY))


def consumption_by_household(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Readings, total, mean usage and peak demand per household."""
    start(spark)
    return reports.consumption_by_household(cleaned(spark, feed_dir, ENERGY))


def tariff_comparison(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Households, mean rates and mean bill per tariff plan and provider."""
    start(spark)
    return reports.tariff_comparison(cleaned(spark, feed_dir, TARIFF))


def energy_cost_analysis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each household's total usage priced at its mean unit rate."""
    start(spark)
    return reports.energy_cost_analysis(cleaned(spark, feed_dir, ENERGY), cleaned(spark, feed_dir, TARIFF))


def preview_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The first ten landed meter rows in a fixed, repeatable order."""
    start(spark)
    return reports.preview_rows(
        landed(spark, feed_dir, ENERGY), 10, ["landed_at", "source_file", "household_id", "timestamp"]
    )


def region_monthly_consumption(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Households, total and mean usage per region, year and month."""
    start(spark)
    return reports.region_monthly_consumption(cleaned(spark, feed_dir, ENERGY))


def hourly_load_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Readings, mean usage and mean active power per region and hour of day."""
    start(spark)
    return reports.hourly_load_profile(cleaned(spark, feed_dir, ENERGY))


def top_households_by_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten households with the highest total usage."""
    start(spark)
    return reports.top_households_by_usage(cleaned(spark, feed_dir, ENERGY), 10)


def household_monthly_cost(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each household's monthly usage priced at its mean unit rate."""
    start(spark)
    return reports.household_monthly_cost(cleaned(spark, feed_dir, ENERGY), cleaned(spark, feed_dir, TARIFF))


# ---------------------------------------------------------------- dimensions and fact

def dim_household(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """One row per household with the greatest value of each meter attribute."""
    start(spark)
    return _gold(spark, "dim_household", star.dim_household(silver_rows(spark, feed_dir, ENERGY)), work_dir)


def dim_weather(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct household and weather attribute combinations."""
    start(spark)
    return _gold(spark, "dim_weather", star.dim_weather(silver_rows(spark, feed_dir, WEATHER)), work_dir)


def dim_device(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct device attribute combinations of current rows."""
    start(spark)
    return _gold(spark, "dim_device", star.dim_device(silver_rows(spark, feed_dir, DEVICE)), work_dir)


def dim_grid(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct grid attribute combinations of current rows."""
    start(spark)
    return _gold(spark, "dim_grid", star.dim_grid(silver_rows(spark, feed_dir, GRID)), work_dir)


def dim_tariff(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct tariff attribute combinations of current rows."""
    start(spark)
    return _gold(spark, "dim_tariff", star.dim_tariff(silver_rows(spark, feed_dir, TARIFF)), work_dir)


def _sides(spark: SparkSession, feed_dir: str):
    return (cleaned(spark, feed_dir, WEATHER), cleaned(spark, feed_dir, GRID),
            cleaned(spark, feed_dir, TARIFF), cleaned(spark, feed_dir, DEVICE))


def fact_energy_usage(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every cleaned reading beside the weather, grid, tariff and device rows of its household."""
    start(spark)
    df = star.fact_energy_usage(cleaned(spark, feed_dir, ENERGY), *_sides(spark, feed_dir))
    return _gold(spark, "fact_energy_usage", df, work_dir)


def fact_key_duplicates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """(household_id, timestamp) pairs carried by more than one fact row."""
    start(spark)
    return star.fact_key_duplicates(cleaned(spark, feed_dir, ENERGY), *_sides(spark, feed_dir))


def billing_analytics(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Billing dashboard over tariff rows joined with readings of the same household."""
    start(spark)
    df = star.billing_analytics(cleaned(spark, feed_dir, TARIFF), cleaned(spark, feed_dir, ENERGY))
    return _gold(spark, "billing_analytics", df, work_dir)


def device_monitoring(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Device dashboard over device rows joined with readings of the same household."""
    start(spark)
    df = star.device_monitoring(cleaned(spark, feed_dir, DEVICE), cleaned(spark, feed_dir, ENERGY))
    return _gold(spark, "device_monitoring", df, work_dir)


def weather_impact(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Weather dashboard over weather rows joined with readings of the same household."""
    start(spark)
    df = star.weather_impact(cleaned(spark, feed_dir, WEATHER), cleaned(spark, feed_dir, ENERGY))
    return _gold(spark, "weather_impact", df, work_dir)


def executive_dashboard(spark: SparkSession, feed_dir: str, work_dir: str | None = None) -> DataFrame:
    """Twelve executive KPIs over readings left-joined with weather, device and tariff rows."""
    start(spark)
    df = star.executive_dashboard(
        cleaned(spark, feed_dir, ENERGY), cleaned(spark, feed_dir, WEATHER),
        cleaned(spark, feed_dir, DEVICE), cleaned(spark, feed_dir, TARIFF),
    )
    return _gold(spark, "executive_dashboard", df, work_dir)


def peak_hour_by_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each region's hour of day with the highest mean usage."""
    start(spark)
    return reports.peak_hour_by_region(cleaned(spark, feed_dir, ENERGY))


def household_daily_load_shape(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each household's mean usage per hour of day."""
    start(spark)
    return reports.household_daily_load_shape(cleaned(spark, feed_dir, ENERGY))
