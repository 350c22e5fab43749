"""Household reports: unusual readings, silent meters, daily marts, bills, feeders and load segments.

The inputs are cleaned (silver) rows. One household may hold a large share of the readings, so its rows
are first reduced or cut into spans of value or time; no task gets all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwise.feeds import Feed
from wattwise.functions.hashing import values_hashes
from wattwise.functions.text import standardized
from wattwise.operators.asof import as_of_join, join_intervals


def known_households(df: DataFrame) -> DataFrame:
    """Rows with standardized household ids; rows left without one drop out."""
    return df.withColumn("household_id", standardized("household_id")).filter("household_id IS NOT NULL")


def first_landed(df: DataFrame, feed: Feed) -> DataFrame:
    """One row for all that are equal but for their file, with the time at which the first of them landed.

    Rows are compared by hashes within their household; columns that the caller doesn't use are not moved.
    """
    columns = [c for c in df.columns if c not in ("source_file", "landed_at", feed.key_column)]
    first = df.groupBy("household_id", *values_hashes(columns)).agg(
        F.min("landed_at").alias("landed_at"), *[F.first(c).alias(c) for c in columns if c != "household_id"])
    return first.select(*columns, "landed_at")


def number_or_null(c: str) -> Column:
    """A measure whose NaN counts as missing."""
    return F.when(~F.isnan(c), F.col(c))


# ---------------------------------------------------------------- unusual readings

#: Spans of value into which a household's readings are cut to find a rank.
SPANS = 64


def _quartiles(energy: DataFrame, value: str) -> DataFrame:
    """household_id, q1, q3: exact values at ranks ceil(n / 4) and ceil(3n / 4).

    Estimated cut points split each household's distinct values into spans. Counts per span tell
    which span holds a rank; only that span's values are put in order.
    """
    counts = energy.groupBy("household_id", value).agg(F.count("*").alias("n"))
    cuts = energy.groupBy("household_id").agg(F.percentile_approx(value, [i / SPANS for i in range(1, SPANS)], 10 * SPANS).alias("cuts"))
    placed = counts.join(cuts, "household_id").withColumn("span", F.size(F.filter("cuts", lambda c: c < F.col(value)))).drop("cuts")
    households = Window.partitionBy("household_id")
    target = lambda name, rank: F.struct(F.lit(name).alias("name"), F.expr(rank).alias("rank"))
    spans = (placed.groupBy("household_id", "span").agg(F.sum("n").alias("held"))
             .withColumn("upto", F.sum("held").over(households.orderBy("span"))).withColumn("all", F.sum("held").over(households))
             .withColumn("target", F.explode(F.array(target("q1", "(all + 3) div 4"), target("q3", "(3 * all + 3) div 4"))))
             .filter("target.rank <= upto AND target.rank > upto - held")
             .select("household_id", "span", "target.*", (F.col("upto") - F.col("held")).alias("before")))
    order = Window.partitionBy("household_id", "span", "name").orderBy(value)
    reached = placed.join(spans, ["household_id", "span"]).withColumn("reached", F.col("before") + F.sum("n").over(order)).filter("reached >= rank")
    return reached.groupBy("household_id").agg(*[F.min(F.when(F.col("name") == q, F.col(value))).alias(q) for q in ("q1", "q3")])


def unusual_readings(energy: DataFrame, reach: float = 3.0) -> DataFrame:
    """Readings more than `reach` interquartile ranges outside their household's middle half."""
    rows = known_households(energy).filter(~F.isnan("energy_usage_kwh")).select("household_id", "timestamp", "energy_usage_kwh")
    spread = F.lit(reach) * (F.col("q3") - F.col("q1"))
    limits = _quartiles(rows, "energy_usage_kwh").select(
        "household_id", (F.col("q1") - spread).alias("lower_limit"), (F.col("q3") + spread).alias("upper_limit"))
    return (rows.join(limits, "household_id").filter("energy_usage_kwh < lower_limit OR energy_usage_kwh > upper_limit")
            .select("household_id", "timestamp", "energy_usage_kwh", "lower_limit", "upper_limit"))


# ---------------------------------------------------------------- reporting gaps

def meter_reporting_gaps(energy: DataFrame, min_gap: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Stretches longer than `min_gap` without a reading of a household; ongoing ones have no end.

    Readings are compared with the next one of the same month, and the last of each month with the
    first of the household's next month.
    """
    rows = known_households(energy).select("household_id", "timestamp", F.date_trunc("month", "timestamp").alias("month")).distinct()
    latest = rows.agg(F.max("timestamp")).first()[0]
    within = rows.withColumn("next", F.lead("timestamp").over(Window.partitionBy("household_id", "month").orderBy("timestamp"))).filter("next IS NOT NULL")
    months = rows.groupBy("household_id", "month").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("timestamp"))
    across = months.withColumn("next", F.lead("first").over(Window.partitionBy("household_id").orderBy("month")))
    silent = F.unix_micros(F.coalesce("gap_end", F.lit(latest).cast("timestamp"))) - F.unix_micros("gap_start")
    return (within.select("household_id", "timestamp", "next").union(across.select("household_id", "timestamp", "next")).toDF("household_id", "gap_start", "gap_end")
            .withColumn("silent", silent).filter(F.col("silent") > int(min_gap / dt.timedelta(microseconds=1)))
            .select("household_id", "gap_start", "gap_end", F.expr("silent div 60000000").alias("silent_minutes")))


# ---------------------------------------------------------------- daily mart and bills

def household_daily_mart(energy: DataFrame, weather: DataFrame, tariff: DataFrame, feeds: tuple[Feed, Feed, Feed]) -> DataFrame:
    """Each household's usage per date beside the mean weather of the date and the unit rate at its end."""
    e, w, t = (first_landed(known_households(df), feed) for df, feed in zip((energy, weather, tariff), feeds))
    date = F.to_date("timestamp").alias("consumption_date")
    days = e.groupBy("household_id", date).agg(
        F.count("*").alias("readings"), F.sum(number_or_null("energy_usage_kwh")).alias("total_usage"), F.max(number_or_null("peak_demand_kw")).alias("peak_demand"))
    means = {"average_temperature": "temperature_celsius", "average_humidity": "humidity_percent", "average_rainfall": "rainfall_mm"}
    skies = w.groupBy("household_id", date).agg(*[F.avg(number_or_null(c)).alias(name) for name, c in means.items()])
    ended = (F.date_add("consumption_date", 1).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")).alias("ended")
    priced = as_of_join(days.select("*", ended), t.withColumn("unit_rate", number_or_null("unit_rate")), "household_id", "ended", "landed_at", "unit_rate")
    return priced.join(skies, ["household_id", "consumption_date"], "left").select(
        "household_id", "consumption_date", "readings", "total_usage", "peak_demand", *means, "unit_rate")


def periods(changes: DataFrame, time: str) -> DataFrame:
    """household_id, period (from 1), valid_from, valid_to: the stretches between a household's change times."""
    order = Window.partitionBy("household_id").orderBy(time)
    return changes.select("household_id", time).distinct().select(
        "household_id", F.row_number().over(order).alias("period"), F.col(time).alias("valid_from"), F.lead(time).over(order).alias("valid_to"))


def billing_reconciliation(energy: DataFrame, tariff: DataFrame, feeds: tuple[Feed, Feed]) -> DataFrame:
    """Units billed beside the units metered since the previous bill; readings after the last bill have no billed_at."""
    e, t = (first_landed(known_households(df), feed) for df, feed in zip((energy, tariff), feeds))
    since = periods(t, "landed_at")
    bills = (t.groupBy("household_id", "landed_at").agg(F.sum(number_or_null("billing_units")).alias("billed_units"))
             .withColumnRenamed("landed_at", "valid_from").join(since, ["household_id", "valid_from"])
             .select("household_id", F.col("period").alias("bill"), F.col("valid_from").alias("billed_at"), "billed_units"))
    # A reading after the n-th bill is covered by the next one.
    metered = (join_intervals(e.select("household_id", "timestamp", "energy_usage_kwh"), since, "household_id", "timestamp", ["period"])
               .groupBy("household_id", (F.coalesce("period", F.lit(0)) + 1).alias("bill"))
               .agg(F.count("*").alias("readings"), F.sum(number_or_null("energy_usage_kwh")).alias("metered_kwh")))
    both = bills.join(metered, ["household_id", "bill"], "full").withColumn("metered_kwh", F.coalesce("metered_kwh", F.lit(0.0)))
    return both.select("household_id", "billed_at", F.coalesce("readings", F.lit(0)).alias("readings"), "metered_kwh", "billed_units",
                       (F.col("billed_units") - F.col("metered_kwh")).alias("difference"))


def tariff_change_impact(energy: DataFrame, versions: DataFrame) -> DataFrame:
    """Mean usage of a household before and after each change of its tariff versions.

    `versions` is the SCD2 history. A version counts in every period from its start to its end.
    """
    spans = periods(versions, "effective_date")
    usage = (join_intervals(energy.filter(~F.isnan("energy_usage_kwh")).select("household_id", "timestamp", "energy_usage_kwh"), spans, "household_id", "timestamp", ["period"])
             .filter("period IS NOT NULL").groupBy("household_id", "period").agg(F.count("*").alias("readings"), F.avg("energy_usage_kwh").alias("average_usage")))
    times = versions.groupBy("household_id").agg(F.sort_array(F.collect_set("effective_date")).alias("times"))
    last = F.coalesce(F.array_position("times", F.col("end_date")) - 1, F.size("times").cast("long"))
    plans = (versions.join(times, "household_id").withColumn("period", F.explode(F.sequence(F.array_position("times", F.col("effective_date")), last)))
             .groupBy("household_id", F.col("period").cast("int").alias("period"))
             .agg(F.sort_array(F.collect_set(F.coalesce(F.concat(F.lit("="), "tariff_plan_type"), F.lit("-")))).alias("plans")))
    known = spans.join(usage, ["household_id", "period"], "left").join(plans, ["household_id", "period"], "left")
    order = Window.partitionBy("household_id").orderBy("period")
    before = {c: F.lag(c).over(order) for c in ("readings", "average_usage", "plans")}
    none = F.lit(0).cast("long")
    return known.select(
        "household_id", F.col("valid_from").alias("changed_at"), (before["plans"] != F.col("plans")).alias("plan_changed"),
        F.coalesce(before["readings"], none).alias("readings_before"), before["average_usage"].alias("average_usage_before"),
        F.coalesce("readings", none).alias("readings_after"), F.col("average_usage").alias("average_usage_after"), "period").filter("period > 1").drop("period")


# ---------------------------------------------------------------- feeders and peaks

def grid_feeder_load(energy: DataFrame, grid: DataFrame) -> DataFrame:
    """Energy drawn per feeder line and date beside the mean capacity of its households' connections."""
    days = (energy.filter(~F.isnan("energy_usage_kwh")).groupBy("household_id", F.to_date("timestamp").alias("load_date")).agg(F.sum("energy_usage_kwh").alias("usage"))
            .withColumn("ended", F.date_add("load_date", 1).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")))
    start = days.agg(F.min("ended")).first()[0]
    capacity = number_or_null("grid_capacity_kw")
    best = F.min(F.struct(F.col("feeder_line").isNull().alias("unnamed"), "feeder_line", capacity.isNull().alias("unknown"), (-capacity).alias("minus")))
    records = grid.groupBy("household_id", "landed_at").agg(best.alias("best"))
    order = Window.partitionBy("household_id").orderBy("landed_at")
    # The first connection known also holds for the time before it.
    opened = F.when(F.row_number().over(order) == 1, F.least("landed_at", F.lit(start).cast("timestamp"))).otherwise(F.col("landed_at"))
    connections = records.select("household_id", opened.alias("valid_from"), F.lead("landed_at").over(order).alias("valid_to"),
                                 F.col("best.feeder_line").alias("feeder_line"), (-F.col("best.minus")).alias("capacity"), F.lit(True).alias("connected"))
    load = (join_intervals(days, connections, "household_id", "ended", ["feeder_line", "capacity", "connected"]).filter("connected")
            .groupBy("feeder_line", "load_date").agg(F.count("*").alias("households"), F.sum("usage").alias("total_usage_kwh"), F.avg("capacity").alias("capacity_kw")))
    used = F.when(F.col("capacity_kw") > 0, F.col("total_usage_kwh") / (24 * F.col("capacity_kw")))
    return load.withColumn("utilization", used).withColumn("overloaded", F.col("utilization") > 1)


def peak_demand_shares(energy: DataFrame, feed: Feed) -> DataFrame:
    """Each household's share of the hour with the highest total demand of each month."""
    hours = (first_landed(known_households(energy).filter(~F.isnan("energy_usage_kwh")), feed)
             .groupBy("household_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(F.sum("energy_usage_kwh").alias("usage"))
             .withColumn("month_start", F.trunc("hour", "month")))
    totals = hours.groupBy("month_start", "hour").agg(F.sum("usage").alias("total"))
    peaks = totals.groupBy("month_start").agg(F.min(F.struct((-F.col("total")).alias("minus"), "hour")).alias("peak")).select(
        "month_start", F.col("peak.hour").alias("peak_hour"), (-F.col("peak.minus")).alias("peak_total"))
    held = F.coalesce(F.sum(F.when(F.col("hour") == F.col("peak_hour"), F.col("usage"))), F.lit(0.0))
    return (hours.join(peaks, "month_start").groupBy("household_id", "month_start", "peak_hour", "peak_total").agg(held.alias("peak_usage_kwh"))
            .select("household_id", "month_start", "peak_hour", "peak_usage_kwh",
                    F.when(F.col("peak_total") != 0, F.col("peak_usage_kwh") / F.col("peak_total")).alias("peak_share")))


# ---------------------------------------------------------------- load segments

def load_profiles(energy: DataFrame) -> DataFrame:
    """household_id and the share of its usage in each hour of day, as columns h0 to h23."""
    rows = known_households(energy).filter(~F.isnan("energy_usage_kwh"))
    usage = rows.groupBy("household_id").agg(
        F.sum("energy_usage_kwh").alias("total"),
        *[F.coalesce(F.sum(F.when(F.hour("timestamp") == h, F.col("energy_usage_kwh"))), F.lit(0.0)).alias(f"h{h}") for h in range(24)])
    return usage.filter("total > 0").select("household_id", *[(F.col(f"h{h}") / F.col("total")).alias(f"h{h}") for h in range(24)])


def _distance(centre: list[float]) -> Column:
    return sum((F.pow(F.col(f"h{h}") - F.lit(c), 2) for h, c in enumerate(centre)), F.lit(0.0))


def segment_households(profiles: DataFrame, k: int = 5, rounds: int = 60, seed: int = 1) -> DataFrame:
    """household_id and segment, by k-means over the profiles; no segment stays empty.

    First centres are drawn with chances that grow with the squared distance from those drawn before,
    so they differ as long as profiles do. Each round is one aggregate over the households. A segment
    that lost all its households starts again at the profile farthest from its centre. `profiles`
    is read in every round, so store it first.
    """
    hours = F.array(*[F.col(f"h{h}") for h in range(24)])
    centres: list[list[float]] = []
    for i in range(k):
        nearest = F.least(*[_distance(c) for c in centres], F.lit(float("inf"))) if centres else F.lit(1.0)
        draw = (F.shiftrightunsigned(F.xxhash64("household_id", F.lit(seed + i)), 11) + 1) / F.lit(2.0**53)
        found = profiles.withColumn("near", nearest).filter("near > 1e-18").agg(F.min_by(hours, -F.log(draw) / F.col("near"))).first()[0]
        if found is None:
            break
        centres.append(list(found))
    if not centres:
        return profiles.select("household_id", F.lit(0).alias("segment"))

    whole = profiles
    for _ in range(rounds):
        placed = profiles.withColumn("distances", F.array(*[_distance(c) for c in centres])).withColumn("own", F.array_min("distances")).withColumn(
            "segment", (F.array_position("distances", F.col("own")) - 1).cast("int"))
        stats = placed.groupBy("segment").agg(
            F.array(*[F.avg(f"h{h}") for h in range(24)]).alias("mean"), F.max_by(hours, "own").alias("far"), F.max("own").alias("reach")).collect()
        means = {r.segment: list(r["mean"]) for r in stats}
        farthest = [list(r.far) for r in sorted(stats, key=lambda r: -r.reach)]
        moved = [means.get(i) or (farthest.pop(0) if farthest else c) for i, c in enumerate(centres)]
        if len(means) == len(centres):
            whole = placed
            if all(abs(a - b) < 1e-4 for old, new in zip(centres, moved) for a, b in zip(old, new)):
                break
        centres = moved
    return whole.select("household_id", "segment")
