"""Replay of regional demand forecasts, each made from what was known before its month began."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days before a month that its forecasts are made from: 52 of each weekday.
HISTORY_DAYS = 364
RECENT_DAYS = 28


def known_before(days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Demand known at the start of each month, by region and month and by weekday as well.

    `days` has region_name, day and usage; days without a row count as zero.
    """
    months = F.sequence(F.add_months(F.trunc("day", "MM"), 1), F.trunc(F.date_add("day", HISTORY_DAYS), "MM"), F.expr("INTERVAL 1 MONTH"))
    known = days.withColumn("month", F.explode(months)).withColumn("weekday", F.weekday("day"))
    recent = F.when(F.col("day") >= F.date_sub("month", RECENT_DAYS), F.col("usage")).otherwise(0.0)
    year = known.groupBy("region_name", "month").agg(
        (F.sum("usage") / HISTORY_DAYS).alias("mean"), (F.sum(F.col("usage") * F.col("usage")) / HISTORY_DAYS).alias("square"),
        (F.sum(recent) / RECENT_DAYS).alias("recent"))
    weekdays = known.groupBy("region_name", "month", "weekday").agg((F.sum("usage") * 7 / HISTORY_DAYS).alias("weekday_mean"))
    spread = weekdays.groupBy("region_name", "month").agg((F.sum(F.col("weekday_mean") * F.col("weekday_mean")) / 7).alias("weekday_square"))
    return year.join(spread, ["region_name", "month"]), weekdays


def demand_forecast_backtest(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each region's demand on every date beside three forecasts of it.

    `mean_forecast` is the mean day of the 364 days before the month, `weekday_forecast` that of the same
    weekday. `model_forecast` starts from the mean and moves towards the weekday's mean and the last four
    weeks' level, each by the share of the difference that chance does not explain. Where days
    differ by chance alone it stays at the mean, so it never trades a sound forecast for noise.
    """
    year, weekdays = known_before(days)
    dates = days.select("region_name").distinct().select("region_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    rows = (dates.join(days, ["region_name", "day"], "left").withColumns({"month": F.trunc("day", "MM"), "weekday": F.weekday("day")})
            .join(year, ["region_name", "month"], "left").join(weekdays, ["region_name", "month", "weekday"], "left")
            .fillna(0.0, ["usage", "mean", "square", "recent", "weekday_mean", "weekday_square"]))

    between = F.col("weekday_square") - F.col("mean") * F.col("mean")
    chance = F.greatest(F.col("square") - F.col("weekday_square"), F.lit(0.0))
    shift = F.col("recent") - F.col("mean")

    def real_share(difference, noise):
        return F.when(difference > noise, 1 - noise / difference).otherwise(0.0)

    model = (F.col("mean") + real_share(between, chance * 7 / HISTORY_DAYS) * (F.col("weekday_mean") - F.col("mean"))
             + real_share(shift * shift, chance / RECENT_DAYS) * shift)
    return rows.select("region_name", F.col("day").alias("forecast_date"), F.col("usage").alias("actual_usage"),
                       F.col("mean").alias("mean_forecast"), F.col("weekday_mean").alias("weekday_forecast"),
                       F.greatest(model, F.lit(0.0)).alias("model_forecast"))
