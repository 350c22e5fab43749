"""Gold summaries and reports over cleaned (silver) rows.

All are declarative aggregates: Spark runs a partial aggregate in every scan task and
shuffles only one row per group and task, so a household holding a large share of the
readings does not concentrate work. Exact distinct counts of households are planned as
a two-level aggregate (group, household) then group, with map-side combining too.
Aggregates follow SQL: NULLs are ignored, a NaN makes a sum or mean NaN and is the max.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _households() -> Column:
    return F.count_distinct(F.col("household_id"))


def _mean(c: str) -> Column:
    return F.avg(F.col(c))


def daily_energy_summary(energy: DataFrame) -> DataFrame:
    """Households, usage, peak demand and consumption per UTC calendar date, ascending."""
    return (
        energy.groupBy(F.to_date("timestamp").alias("consumption_date"))
        .agg(
            _households().alias("total_households"),
            F.sum("energy_usage_kwh").alias("total_energy_usage"),
            _mean("energy_usage_kwh").alias("average_energy_usage"),
            F.max("peak_demand_kw").alias("peak_demand"),
            F.sum("daily_consumption_kwh").alias("total_daily_consumption"),
        )
        .orderBy("consumption_date")
    )


def monthly_energy_summary(energy: DataFrame) -> DataFrame:
    """The same measures per year and month of the reading time, ascending."""
    return (
        energy.groupBy(F.year("timestamp").alias("year"), F.month("timestamp").alias("month"))
        .agg(
            _households().alias("total_households"),
            F.sum("energy_usage_kwh").alias("total_energy_usage"),
            _mean("energy_usage_kwh").alias("average_energy_usage"),
            F.max("peak_demand_kw").alias("highest_peak_demand"),
            F.sum("daily_consumption_kwh").alias("total_monthly_consumption"),
        )
        .orderBy("year", "month")
    )


def yearly_energy_summary(energy: DataFrame) -> DataFrame:
    """The same measures per year of the reading time, ascending."""
    return (
        energy.groupBy(F.year("timestamp").alias("year"))
        .agg(
            _households().alias("total_households"),
            F.sum("energy_usage_kwh").alias("total_energy_usage"),
            _mean("energy_usage_kwh").alias("average_energy_usage"),
            F.max("peak_demand_kw").alias("highest_peak_demand"),
            F.sum("daily_consumption_kwh").alias("total_yearly_consumption"),
        )
        .orderBy("year")
    )


def energy_kpi(energy: DataFrame) -> DataFrame:
    """One row of eight headline KPIs over all cleaned readings; no join, so no inflation."""
    return energy.agg(
        _households().alias("total_households"),
        F.sum("energy_usage_kwh").alias("total_energy_usage"),
        _mean("energy_usage_kwh").alias("average_energy_usage"),
        F.sum("daily_consumption_kwh").alias("total_consumption"),
        _mean("load_factor").alias("average_load_factor"),
        F.max("peak_demand_kw").alias("highest_peak_demand"),
        _mean("voltage_reading").alias("average_voltage"),
        _mean("current_reading").alias("average_current"),
    )


def _consumption(energy: DataFrame, keys: list[str]) -> DataFrame:
    return energy.groupBy(*keys).agg(
        _households().alias("households"),
        F.sum("energy_usage_kwh").alias("total_usage"),
        _mean("energy_usage_kwh").alias("average_usage"),
        F.max("peak_demand_kw").alias("peak_demand"),
    )


def consumption_by_region(energy: DataFrame) -> DataFrame:
    """Households, total, mean usage and peak demand per region (values as given)."""
    return _consumption(energy, ["region_name"])


def consumption_by_city(energy: DataFrame) -> DataFrame:
    """Households, total, mean usage and peak demand per region and city."""
    return _consumption(energy, ["region_name", "city_name"])


def consumption_by_household(energy: DataFrame) -> DataFrame:
    """Readings, total, mean usage and peak demand per household."""
    return energy.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("energy_usage_kwh").alias("total_usage"),
        _mean("energy_usage_kwh").alias("average_usage"),
        F.max("peak_demand_kw").alias("peak_demand"),
    )


def tariff_comparison(tariff: DataFrame) -> DataFrame:
    """Households, mean rates and mean bill per tariff plan and provider."""
    return tariff.groupBy("tariff_plan_type", "utility_provider").agg(
        _households().alias("households"),
        _mean("unit_rate").alias("avg_unit_rate"),
        _mean("peak_rate").alias("avg_peak_rate"),
        _mean("offpeak_rate").alias("avg_offpeak_rate"),
        _mean("monthly_bill").alias("avg_monthly_bill"),
    )


def mean_unit_rate(tariff: DataFrame) -> DataFrame:
    """Each household's mean unit rate over all its tariff rows (one row per household)."""
    return tariff.groupBy("household_id").agg(_mean("unit_rate").alias("avg_unit_rate"))


def energy_cost_analysis(energy: DataFrame, tariff: DataFrame) -> DataFrame:
    """Each household's total usage priced at its mean unit rate.

    Both sides are reduced to one row per household before the join, so rows never
    multiply and the join moves one row per household instead of every reading.
    """
    usage = energy.groupBy("household_id").agg(F.sum("energy_usage_kwh").alias("total_usage"))
    out = usage.join(mean_unit_rate(tariff), "household_id", "inner")
    return out.select(
        "household_id", "total_usage", "avg_unit_rate",
        (F.col("total_usage") * F.col("avg_unit_rate")).alias("energy_cost"),
    )


def region_monthly_consumption(energy: DataFrame) -> DataFrame:
    """Households, total and mean usage per region, year and month."""
    return energy.groupBy(
        "region_name", F.year("timestamp").alias("year"), F.month("timestamp").alias("month")
    ).agg(
        _households().alias("households"),
        F.sum("energy_usage_kwh").alias("total_usage"),
        _mean("energy_usage_kwh").alias("average_usage"),
    )


def hourly_load_profile(energy: DataFrame) -> DataFrame:
    """Readings, mean usage and mean active power per region and hour of day (UTC)."""
    return energy.groupBy("region_name", F.hour("timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        _mean("energy_usage_kwh").alias("average_usage"),
        _mean("active_power_kw").alias("average_active_power"),
    )


def top_households_by_usage(energy: DataFrame, n: int = 10) -> DataFrame:
    """The n households with the largest total usage (NULL and NaN readings ignored).

    Per-household totals are computed in parallel; the top-n then runs as Spark's
    TakeOrderedAndProject, where each task keeps only its own n best rows.
    """
    usable = energy.filter(F.col("energy_usage_kwh").isNotNull() & ~F.isnan("energy_usage_kwh"))
    totals = usable.groupBy("household_id").agg(F.sum("energy_usage_kwh").alias("total_usage"))
    top = totals.orderBy(F.col("total_usage").desc(), F.col("household_id").asc()).limit(n)
    # The window runs over at most n rows that the limit already gathered.
    rank = F.row_number().over(Window.orderBy(F.col("total_usage").desc(), F.col("household_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "household_id", "total_usage")


def household_monthly_cost(energy: DataFrame, tariff: DataFrame) -> DataFrame:
    """Each household's usage per year and month priced at its mean unit rate."""
    usage = energy.groupBy(
        "household_id", F.year("timestamp").alias("year"), F.month("timestamp").alias("month")
    ).agg(F.sum("energy_usage_kwh").alias("usage_kwh"))
    out = usage.join(mean_unit_rate(tariff), "household_id", "inner")
    return out.select(
        "household_id", "year", "month", "usage_kwh", "avg_unit_rate",
        (F.col("usage_kwh") * F.col("avg_unit_rate")).alias("energy_cost"),
    )


def row_count(df: DataFrame, name: str | None = None) -> DataFrame:
    """Table size as Total_Records (with the table name when given)."""
    out = df.agg(F.count(F.lit(1)).alias("total_records"))
    if name is not None:
        out = out.select(F.lit(name).alias("table_name"), "total_records")
    return out


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows in a fixed order (NULLs first), as a repeatable preview.

    Planned as TakeOrderedAndProject: each task keeps its n best rows, so only
    n rows per task travel to the final merge.
    """
    keys = order_by or []
    rest = [c for c in df.columns if c not in keys]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys + rest]).limit(n)


def peak_hour_by_region(energy: DataFrame) -> DataFrame:
    """Each region's hour of day (UTC) with the highest mean usage, for demand response.

    Means are over readings with a usage value (NULL and NaN left out); a tie goes to the
    earlier hour. Per region the winner is taken with `max_by` over at most 24 grouped
    rows, so no window or sort runs over readings.
    """
    usable = energy.filter(F.col("energy_usage_kwh").isNotNull() & ~F.isnan("energy_usage_kwh"))
    hourly = usable.groupBy("region_name", F.hour("timestamp").alias("hour")).agg(
        F.avg("energy_usage_kwh").alias("average_usage"), F.count(F.lit(1)).alias("readings")
    )
    best = hourly.groupBy("region_name").agg(
        F.max_by(F.struct("hour", "average_usage", "readings"), F.struct("average_usage", -F.col("hour"))).alias("b")
    )
    return best.select(
        "region_name", F.col("b.hour").cast("int").alias("peak_hour"),
        F.col("b.average_usage").alias("average_usage"), F.col("b.readings").alias("readings"),
    )


def household_daily_load_shape(energy: DataFrame) -> DataFrame:
    """Per household and hour of day (UTC): readings with a usage value and their mean.

    NULL and NaN usages are left out. One grouped aggregate with map-side partial
    aggregation, so a household holding many readings is combined before the shuffle.
    """
    usable = energy.filter(F.col("energy_usage_kwh").isNotNull() & ~F.isnan("energy_usage_kwh"))
    return usable.groupBy("household_id", F.hour("timestamp").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("energy_usage_kwh").alias("average_usage")
    )
