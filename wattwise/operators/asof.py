"""As-of join: each reading priced at the tariff in force when it was taken.

Tariff records per household become validity intervals [from, to): a record is in
force from its landed_at until the household's next landing. The readings are joined
to the intervals on household and a month bucket (an interval is listed under every
month it overlaps), then filtered to the interval holding the reading time. Each
reading meets only the few intervals of its own household and month, and the equi-key
includes time, so a household with very many readings is spread over many join keys.
Readings later than the month of the last landing are looked up under that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def validity_intervals(records: DataFrame, key: str, time_col: str, value: str) -> DataFrame:
    """key, valid_from, valid_to (NULL when open), value: the mean `value` of the records
    sharing the latest landing time, in force until the key's next landing.

    The window runs per key over one row per landing time, which the landing schedule
    bounds (it does not grow with readings).
    """
    per_time = records.filter(F.col(time_col).isNotNull()).groupBy(key, time_col).agg(F.avg(value).alias(value))
    nxt = F.lead(time_col).over(Window.partitionBy(key).orderBy(time_col))
    return per_time.select(key, F.col(time_col).alias("valid_from"), nxt.alias("valid_to"), value)


def join_intervals(events: DataFrame, intervals: DataFrame, key: str, event_time: str, columns: list[str]) -> DataFrame:
    """Every event with `columns` of its key's interval that holds `event_time` (NULL if none).

    `intervals` has key, valid_from and valid_to (exclusive; NULL when open) beside the columns.
    Reads the events once. The month after which no interval begins is taken from the intervals,
    the smaller side. Listed under all their months, intervals take far more room than Spark expects
    of them, so they are merged with the events and never held in memory as a whole.
    """
    last_month = intervals.agg(F.max(_month(F.col("valid_from")))).first()[0] or 0
    first_m = _month(F.col("valid_from"))
    last_m = F.coalesce(F.least(_month(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND")), F.lit(last_month)), F.lit(last_month))
    named = {c: f"__{i}" for i, c in enumerate(columns)}
    buckets = intervals.select(key, "valid_from", "valid_to", *[F.col(c).alias(n) for c, n in named.items()],
                               F.explode(F.sequence(first_m, F.greatest(first_m, last_m))).alias("__m"))
    ev = events.withColumn("__m", F.when(F.col(event_time).isNotNull(), F.least(_month(F.col(event_time)), F.lit(last_month))))
    cond = [
        ev[key] == buckets[key], ev["__m"] == buckets["__m"],
        ev[event_time] >= buckets["valid_from"],
        buckets["valid_to"].isNull() | (ev[event_time] < buckets["valid_to"]),
    ]
    return ev.join(buckets.hint("merge"), cond, "left").select(*[ev[c] for c in events.columns], *[F.col(n).alias(c) for c, n in named.items()])


def as_of_join(events: DataFrame, records: DataFrame, key: str, event_time: str, record_time: str,
               value: str) -> DataFrame:
    """Every event with the `value` of its key's record in force at `event_time` (NULL if none)."""
    return join_intervals(events, validity_intervals(records, key, record_time, value), key, event_time, [value])
