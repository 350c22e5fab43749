"""A star schema with one fact row per reading, keyed to its dimension rows.

A dimension's key is a digest of the values that tell its rows apart. It is the same in every
run and in every table, so facts get their keys without a lookup in the dimensions.

The grid, tariff and weather rows of a reading are found per household first, as one timeline
of the keys in force and one key per day. Each reading meets exactly one row of either, so
reports can join the dimensions without multiplying readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwise.feeds import DEVICE, ENERGY, GRID, TARIFF, WEATHER, Feed
from wattwise.operators import star
from wattwise.operators.asof import join_intervals


def row_key(columns: list[str] | tuple[str, ...]) -> Column:
    """A digest of text columns; NULL differs from every text."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def nulls_last(columns: list[str] | tuple[str, ...]) -> Column:
    """A value that sorts as the columns do one after the other, by code point with NULL last."""
    return F.struct(*[c for i, name in enumerate(columns) for c in (F.col(name).isNull().alias(f"n{i}"), F.col(name).alias(f"v{i}"))])


def dimensions(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimensions by name, each with its unique key in front."""
    made = {
        "dim_household": (star.dim_household(silver["energy"]), "household_key", ["household_id"]),
        "dim_weather": (star.dim_weather(silver["weather"]), "weather_key", ["household_id", *WEATHER.attributes]),
        "dim_device": (star.dim_device(silver["device"]), "device_key", DEVICE.attributes),
        "dim_grid": (star.dim_grid(silver["grid"]), "grid_key", GRID.attributes),
        "dim_tariff": (star.dim_tariff(silver["tariff"]), "tariff_key", TARIFF.attributes),
    }
    return {name: dim.select(row_key(told_apart_by).alias(key), "*") for name, (dim, key, told_apart_by) in made.items()}


def household_devices(device: DataFrame) -> DataFrame:
    """household_key and device_key of every kind of device that a household has."""
    return star.current_rows(device).select(
        row_key(["household_id"]).alias("household_key"), row_key(DEVICE.attributes).alias("device_key")).distinct()


def keys_in_force(grid: DataFrame, tariff: DataFrame) -> DataFrame:
    """household_id, valid_from, valid_to, grid_key and tariff_key: which rows held when.

    A landed row holds until the household's next landing of that feed; of rows landed together,
    the one with the smallest attributes. The timeline has a row per landing, however many readings there are.
    """
    def landings(df: DataFrame, feed: Feed, key: str) -> DataFrame:
        return star.current_rows(df).groupBy("household_id", F.col("landed_at").alias("valid_from")).agg(
            F.min_by(row_key(feed.attributes), nulls_last(feed.attributes)).alias(key))

    both = landings(grid, GRID, "grid_key").unionByName(landings(tariff, TARIFF, "tariff_key"), allowMissingColumns=True)
    changes = both.groupBy("household_id", "valid_from").agg(F.max("grid_key").alias("grid_key"), F.max("tariff_key").alias("tariff_key"))
    timeline = Window.partitionBy("household_id").orderBy("valid_from")
    return changes.select("household_id", "valid_from", F.lead("valid_from").over(timeline).alias("valid_to"),
                          *[F.last(key, ignorenulls=True).over(timeline).alias(key) for key in ("grid_key", "tariff_key")])


def weather_of_day(weather: DataFrame) -> DataFrame:
    """household_id, day and weather_key: the latest landed observation of the day."""
    latest = F.struct((-F.unix_micros("landed_at")).alias("landed"), nulls_last(WEATHER.attributes).alias("attributes"))
    return weather.groupBy("household_id", F.to_date("timestamp").alias("day")).agg(
        F.min_by(row_key(["household_id", *WEATHER.attributes]), latest).alias("weather_key"))


def reading_facts(energy: DataFrame, weather: DataFrame, grid: DataFrame, tariff: DataFrame) -> DataFrame:
    """One row per reading: its keys, household, time and measures. A key without a row is NULL."""
    readings = energy.select("household_id", "timestamp", *ENERGY.measures)
    keyed = join_intervals(readings, keys_in_force(grid, tariff), "household_id", "timestamp", ["grid_key", "tariff_key"])
    return (keyed.withColumn("day", F.to_date("timestamp")).join(weather_of_day(weather), ["household_id", "day"], "left")
            .select(row_key(["household_id"]).alias("household_key"), "weather_key", "grid_key", "tariff_key", *readings.columns))


def reading_report(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each reading's usage with its region, weather, feeder and tariff, read through the keys."""
    read = {
        "dim_household": ("household_key", ["region_name", "city_name"]),
        "dim_weather": ("weather_key", ["climate_zone", "condition_type"]),
        "dim_grid": ("grid_key", ["substation_name", "feeder_line"]),
        "dim_tariff": ("tariff_key", ["tariff_plan_type", "utility_provider"]),
    }
    rows = facts.select(*[key for key, _ in read.values()], "household_id", "timestamp", "energy_usage_kwh")
    for name, (key, columns) in read.items():
        rows = rows.join(dims[name].select(key, *columns), key, "left")
    return rows.select("household_id", "timestamp", "energy_usage_kwh", *[c for _, columns in read.values() for c in columns])
