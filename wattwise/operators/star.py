"""Dimensions, the wide fact table, and the dashboards built over household joins.

Every join in the model is an equi-join on `household_id` alone, time ignored, so a
household's rows multiply: one fact row per combination of a reading and one matching
row of each side feed. The fact table must hold those rows; the dashboards need only
their aggregates, so they are computed without producing them:

1. each side is reduced per household (and its own grouping columns) to its row count
   `n` and, per measure, the sum, the non-NULL count and the maximum;
2. the reduced sides are joined on household_id (one row per household and group);
3. a side's sums are weighted by the product of the other sides' row counts (an
   unmatched side of a left join counts 1): SUM(x) = sum(sum_x * w),
   AVG(x) = sum(sum_x * w) / sum(count_x * w); MAX and COUNT(DISTINCT) need no weight.

The cost then follows the size of the inputs, not of their product, and a household
holding a large share of the readings collapses to a few rows before any join shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.feeds import DEVICE, ENERGY, GRID, TARIFF, WEATHER
from wattwise.operators.cleanse import current_rows

# Columns of the wide fact table, by the feed they come from, in output order.
FACT_ENERGY_COLUMNS = ["household_id", *ENERGY.attributes, *ENERGY.measures, "timestamp"]
FACT_WEATHER_COLUMNS = ["temperature_celsius", "humidity_percent", "wind_speed_kmh", "rainfall_mm", "pressure_hpa", "solar_radiation"]
FACT_GRID_COLUMNS = ["grid_load_kw", "transformer_load", "line_loss_percent", "demand_forecast_kw", "reserve_margin"]
FACT_TARIFF_COLUMNS = ["unit_rate", "peak_rate", "offpeak_rate", "monthly_bill"]
FACT_DEVICE_COLUMNS = ["device_power_kw", "runtime_hours", "energy_draw_kwh", "efficiency_ratio"]
FACT_COLUMNS = FACT_ENERGY_COLUMNS + FACT_WEATHER_COLUMNS + FACT_GRID_COLUMNS + FACT_TARIFF_COLUMNS + FACT_DEVICE_COLUMNS


# ---------------------------------------------------------------- dimensions

def dim_household(energy: DataFrame) -> DataFrame:
    """One row per household of current rows; each attribute is its own greatest value."""
    return household_rows(energy, [])


def dim_weather(weather: DataFrame) -> DataFrame:
    """Distinct household and weather attribute combinations (no is_current filter)."""
    return weather.select("household_id", *WEATHER.attributes).distinct()


def dim_device(device: DataFrame) -> DataFrame:
    """Distinct device attribute combinations of current rows, without household."""
    return current_rows(device).select(*DEVICE.attributes).distinct()


def dim_grid(grid: DataFrame) -> DataFrame:
    """Distinct grid attribute combinations of current rows, without household."""
    return current_rows(grid).select(*GRID.attributes).distinct()


def dim_tariff(tariff: DataFrame) -> DataFrame:
    """Distinct tariff attribute combinations of current rows, without household."""
    return current_rows(tariff).select(*TARIFF.attributes).distinct()


# ---------------------------------------------------------------- fact

def side_combinations(weather: DataFrame, grid: DataFrame, tariff: DataFrame, device: DataFrame) -> DataFrame:
    """Per household, every combination of one weather, grid, tariff and device row.

    A side without rows for a household that another side has contributes one NULL
    row. The side feeds are small next to the readings, so combining them first lets
    the readings be shuffled once, for a single join.
    """
    sides = [
        weather.select("household_id", *FACT_WEATHER_COLUMNS),
        grid.select("household_id", *FACT_GRID_COLUMNS),
        tariff.select("household_id", *FACT_TARIFF_COLUMNS),
        device.select("household_id", *FACT_DEVICE_COLUMNS),
    ]
    return reduce(lambda a, b: a.join(b, "household_id", "full"), sides)


def fact_energy_usage(energy: DataFrame, weather: DataFrame, grid: DataFrame, tariff: DataFrame, device: DataFrame) -> DataFrame:
    """Every reading beside every weather, grid, tariff and device row of its household.

    Equal to four left joins of the readings on household_id. The readings are joined
    once with the combined sides. A household with more than ROWS_PER_PART fact rows is
    joined in parts, each with its share of the readings, so that no task writes them all.
    """
    e, sides = energy.select(*FACT_ENERGY_COLUMNS), side_combinations(weather, grid, tariff, device)
    large = F.broadcast(large_households(energy, weather, grid, tariff, device))
    reading = F.xxhash64(*FACT_ENERGY_COLUMNS)
    e = e.join(large, "household_id", "left").withColumn("part", F.coalesce(F.pmod(reading, F.col("parts")), F.lit(0).cast("bigint")))
    sides = sides.join(large, "household_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("parts") - 1, F.lit(0).cast("bigint")))))
    return e.join(sides.drop("parts"), ["household_id", "part"], "left").select(*FACT_COLUMNS)


#: Fact rows of one household that are joined and written together.
ROWS_PER_PART = 500_000


def large_households(energy: DataFrame, weather: DataFrame, grid: DataFrame, tariff: DataFrame, device: DataFrame) -> DataFrame:
    """household_id and parts of the households with more than ROWS_PER_PART fact rows; at most one per so many rows."""
    readings = energy.groupBy("household_id").agg(F.count(F.lit(1)).alias("readings"))
    rows = F.col("readings") * F.col("fact_rows_per_reading")
    return _with_multiplicity(readings, weather, grid, tariff, device).filter(rows > ROWS_PER_PART).select(
        "household_id", F.ceil(rows / ROWS_PER_PART).alias("parts"))


def side_counts(weather: DataFrame, grid: DataFrame, tariff: DataFrame, device: DataFrame) -> DataFrame:
    """Per household with any side row: how many fact rows each of its readings yields."""
    counts = [
        df.groupBy("household_id").agg(F.count(F.lit(1)).alias(f"n_{name}"))
        for name, df in (("weather", weather), ("grid", grid), ("tariff", tariff), ("device", device))
    ]
    joined = reduce(lambda a, b: a.join(b, "household_id", "full"), counts)
    mult = reduce(
        lambda acc, name: acc * F.coalesce(F.col(f"n_{name}"), F.lit(1)),
        ["weather", "grid", "tariff", "device"],
        F.lit(1).cast("bigint"),
    )
    return joined.select("household_id", mult.alias("fact_rows_per_reading"))


def _with_multiplicity(energy: DataFrame, weather, grid, tariff, device) -> DataFrame:
    m = side_counts(weather, grid, tariff, device)
    return energy.join(m, "household_id", "left").withColumn(
        "fact_rows_per_reading", F.coalesce(F.col("fact_rows_per_reading"), F.lit(1).cast("bigint"))
    )


def fact_key_duplicates(energy: DataFrame, weather: DataFrame, grid: DataFrame, tariff: DataFrame, device: DataFrame) -> DataFrame:
    """(household_id, timestamp) pairs carried by more than one fact row, with their count.

    Computed from reading counts per pair times the household's fact rows per reading,
    without producing the fact rows. Readings are first reduced per pair, so the join
    with the per-household counts moves one row per pair.
    """
    pairs = energy.groupBy("household_id", "timestamp").agg(F.count(F.lit(1)).alias("readings"))
    withm = _with_multiplicity(pairs, weather, grid, tariff, device)
    copies = (F.col("readings") * F.col("fact_rows_per_reading")).cast("bigint")
    return withm.select("household_id", "timestamp", copies.alias("copies")).filter(F.col("copies") > 1)


def household_rows(energy: DataFrame, cols: list[str]) -> DataFrame:
    """The household dimension, with how many of a household's readings hold NULL in each of `cols`."""
    return current_rows(energy).groupBy("household_id").agg(
        *[F.max(c).alias(c) for c in ENERGY.attributes], *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in cols]
    )


def fact_null_rows(households: DataFrame, weather: DataFrame, grid: DataFrame, tariff: DataFrame, device: DataFrame, cols: list[str]) -> DataFrame:
    """Per fact column taken from the readings: how many fact rows hold NULL there.

    `households` comes from `household_rows`: one row per household meets the other tables.
    """
    withm = _with_multiplicity(households, weather, grid, tariff, device)
    return withm.agg(*[
        F.coalesce(F.sum(F.col(f"nulls_{c}") * F.col("fact_rows_per_reading")), F.lit(0)).cast("bigint").alias(c)
        for c in cols
    ])


# ---------------------------------------------------------------- dashboards

def _reduce(df: DataFrame, keys: list[str], sums: list[str] = (), means: list[str] = (), maxes: list[str] = (), prefix: str = "") -> DataFrame:
    """Per key: row count, and per measure its sum, non-NULL count and maximum."""
    aggs: list[Column] = [F.count(F.lit(1)).alias(f"{prefix}n")]
    for c in dict.fromkeys(list(sums) + list(means)):
        aggs.append(F.sum(c).alias(f"s_{c}"))
        aggs.append(F.count(c).alias(f"c_{c}"))
    for c in maxes:
        aggs.append(F.max(c).alias(f"m_{c}"))
    return df.groupBy(*keys).agg(*aggs)


def _wsum(c: str, w: Column) -> Column:
    return F.sum(F.col(f"s_{c}") * w)


def _wavg(c: str, w: Column) -> Column:
    return F.try_divide(F.sum(F.col(f"s_{c}") * w), F.sum(F.col(f"c_{c}") * w).cast("double"))


def billing_analytics(tariff: DataFrame, energy: DataFrame) -> DataFrame:
    """Rates, bills and usage by tariff place, plan, provider and customer category.

    Same numbers as grouping the inner join of tariff and energy rows on household_id.
    """
    keys = ["tariff_region", "tariff_city", "tariff_plan_type", "utility_provider"]
    rates = ["unit_rate", "peak_rate", "offpeak_rate", "fixed_charge", "tax_amount", "subsidy_amount"]
    t = _reduce(tariff, ["household_id", *keys], sums=["monthly_bill", "billing_units"], means=rates, prefix="t")
    e = _reduce(energy, ["household_id", "customer_category"], sums=["energy_usage_kwh"], prefix="e")
    j = t.join(e, "household_id", "inner")
    we, wt = F.col("en"), F.col("tn")
    return j.groupBy(*keys, "customer_category").agg(
        F.count_distinct("household_id").alias("total_households"),
        _wavg("unit_rate", we).alias("avg_unit_rate"),
        _wavg("peak_rate", we).alias("avg_peak_rate"),
        _wavg("offpeak_rate", we).alias("avg_offpeak_rate"),
        _wavg("fixed_charge", we).alias("avg_fixed_charge"),
        _wavg("tax_amount", we).alias("avg_tax"),
        _wavg("subsidy_amount", we).alias("avg_subsidy"),
        _wsum("monthly_bill", we).alias("total_monthly_bill"),
        _wsum("billing_units", we).alias("total_billing_units"),
        _wsum("energy_usage_kwh", wt).alias("total_energy_usage"),
    )


def device_monitoring(device: DataFrame, energy: DataFrame) -> DataFrame:
    """Runtime, power, efficiency, draw and usage by device category, brand, model and status.

    Same numbers as grouping the inner join of device and energy rows on household_id.
    """
    keys = ["device_category", "device_brand", "device_model", "maintenance_status"]
    d = _reduce(device, ["household_id", *keys], sums=["energy_draw_kwh"],
                means=["runtime_hours", "device_power_kw", "efficiency_ratio"], prefix="d")
    e = _reduce(energy, ["household_id"], sums=["energy_usage_kwh"], maxes=["peak_demand_kw"], prefix="e")
    j = d.join(e, "household_id", "inner")
    we, wd = F.col("en"), F.col("dn")
    return j.groupBy(*keys).agg(
        F.count_distinct("household_id").alias("total_households"),
        _wavg("runtime_hours", we).alias("avg_runtime_hours"),
        _wavg("device_power_kw", we).alias("avg_device_power"),
        _wavg("efficiency_ratio", we).alias("avg_efficiency"),
        _wsum("energy_draw_kwh", we).alias("total_energy_draw"),
        _wsum("energy_usage_kwh", wd).alias("total_energy_usage"),
        F.max("m_peak_demand_kw").alias("highest_peak_demand"),
    )


def weather_impact(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Mean weather beside energy usage by weather region, city and climate zone.

    Same numbers as grouping the inner join of weather and energy rows on household_id.
    """
    keys = ["weather_region", "weather_city", "climate_zone"]
    w = _reduce(weather, ["household_id", *keys],
                means=["temperature_celsius", "humidity_percent", "rainfall_mm", "wind_speed_kmh", "solar_radiation"], prefix="w")
    e = _reduce(energy, ["household_id"], sums=["energy_usage_kwh"], maxes=["peak_demand_kw"], prefix="e")
    j = w.join(e, "household_id", "inner")
    we, ww = F.col("en"), F.col("wn")
    return j.groupBy(*keys).agg(
        _wavg("temperature_celsius", we).alias("avg_temperature"),
        _wavg("humidity_percent", we).alias("avg_humidity"),
        _wavg("rainfall_mm", we).alias("avg_rainfall"),
        _wavg("wind_speed_kmh", we).alias("avg_wind_speed"),
        _wavg("solar_radiation", we).alias("avg_solar_radiation"),
        _wsum("energy_usage_kwh", ww).alias("total_energy_usage"),
        _wavg("energy_usage_kwh", ww).alias("avg_energy_usage"),
        F.max("m_peak_demand_kw").alias("highest_peak_demand"),
        F.count_distinct("household_id").alias("total_households"),
    )


def executive_dashboard(energy: DataFrame, weather: DataFrame, device: DataFrame, tariff: DataFrame) -> DataFrame:
    """One row of twelve KPIs over readings left-joined with weather, device and tariff rows.

    Sums are inflated by the joins, as the model defines them; energy_kpi holds the
    uninflated totals.
    """
    e = _reduce(energy, ["household_id"], sums=["energy_usage_kwh", "daily_consumption_kwh"],
                maxes=["peak_demand_kw"], prefix="e")
    w = _reduce(weather, ["household_id"], means=["temperature_celsius", "humidity_percent", "rainfall_mm"], prefix="w")
    d = _reduce(device, ["household_id"], means=["efficiency_ratio", "runtime_hours"], prefix="d")
    t = _reduce(tariff, ["household_id"], sums=["monthly_bill"], means=["unit_rate"], prefix="t")
    j = e.join(w, "household_id", "left").join(d, "household_id", "left").join(t, "household_id", "left")
    ne = F.col("en")
    mw, md, mt = (F.coalesce(F.col(c), F.lit(1)) for c in ("wn", "dn", "tn"))
    w_e, w_w, w_d, w_t = mw * md * mt, ne * md * mt, ne * mw * mt, ne * mw * md
    return j.agg(
        F.count_distinct("household_id").alias("total_households"),
        _wsum("energy_usage_kwh", w_e).alias("total_energy_usage"),
        _wavg("energy_usage_kwh", w_e).alias("average_energy_usage"),
        _wsum("daily_consumption_kwh", w_e).alias("total_consumption"),
        F.max("m_peak_demand_kw").alias("highest_peak_demand"),
        _wavg("temperature_celsius", w_w).alias("average_temperature"),
        _wavg("humidity_percent", w_w).alias("average_humidity"),
        _wavg("rainfall_mm", w_w).alias("average_rainfall"),
        _wavg("efficiency_ratio", w_d).alias("average_device_efficiency"),
        _wavg("runtime_hours", w_d).alias("average_runtime"),
        _wsum("monthly_bill", w_t).alias("total_monthly_bill"),
        _wavg("unit_rate", w_t).alias("average_unit_rate"),
    )
