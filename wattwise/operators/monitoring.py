"""Feed quality from one landing day to the next, with alerts on days much worse than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwise.feeds import LINEAGE, Feed
from wattwise.operators.cleanse import typed, validity_rule
from wattwise.operators.quality import values_digest


def daily_quality(rows: DataFrame, feed: Feed) -> DataFrame:
    """feed, landing_date, check_name, rows_landed and rows_failed for each day with landed rows.

    Checks: `rejected` rows fail the feed's silver rule, `unreadable` rows hold a number or time that
    cannot be read, and `repeated` rows have landed before with the same values. All but the first
    copy of a row are repeats, so a day's repeats are its rows less the values first seen on it;
    those come from one aggregate over the values, which combines copies before the shuffle.
    """
    day = F.to_date("landed_at").alias("landing_date")
    parsed = [c for c in (*feed.measures, *(["timestamp"] if feed.has_event_time else [])) if c in rows.columns]
    given = rows.withColumns({f"given_{c}": F.col(c).isNotNull() for c in parsed})
    unreadable = F.array_contains(F.array(*[F.col(f"given_{c}") & F.col(c).isNull() for c in parsed]), True)
    checked = typed(given, feed).groupBy(day).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(~F.coalesce(validity_rule(feed), F.lit(False))).alias("rejected"), F.count_if(unreadable).alias("unreadable"))

    values = values_digest(rows, [c for c in rows.columns if c not in LINEAGE], "values")
    first_seen = rows.groupBy(*values).agg(F.min(F.to_date("landed_at")).alias("landing_date"))
    fresh = first_seen.groupBy("landing_date").agg(F.count(F.lit(1)).alias("fresh"))
    days = checked.join(fresh, "landing_date", "left").withColumn("repeated", F.col("rows_landed") - F.coalesce("fresh", F.lit(0)))
    return days.unpivot(["landing_date", "rows_landed"], ["rejected", "unreadable", "repeated"], "check_name", "rows_failed").select(
        F.lit(feed.name).alias("feed"), "landing_date", "check_name", "rows_landed", "rows_failed")


def quality_alerts(daily: DataFrame, days: int = 28, factor: float = 2.0) -> DataFrame:
    """Each day's failed share beside that of all rows of the `days` days before it.

    `alert` is true where the share is more than `factor` times the usual one, never without earlier rows.
    """
    before = Window.partitionBy("feed", "check_name").orderBy(F.unix_date("landing_date")).rangeBetween(-days, -1)
    shares = daily.withColumns({
        "failed_share": F.col("rows_failed") / F.col("rows_landed"),
        "usual_share": F.sum("rows_failed").over(before) / F.sum("rows_landed").over(before),
    })
    return shares.withColumn("alert", F.coalesce(F.col("failed_share") > F.lit(factor) * F.col("usual_share"), F.lit(False)))
