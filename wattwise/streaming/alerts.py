"""One alert per household and month, as soon as landed readings take its usage past a limit.

A stream stores each landed file's usage once, as small rows keyed to their batch. When it has read
what has landed, the households and months that got new rows are summed in landing order. An alert
is appended unless an earlier run has issued it, so later files never change one. The record of
finished batches is written last: a stopped run is made up for by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattwise.feeds import ENERGY, LINEAGE
from wattwise.functions.hashing import values_hashes
from wattwise.operators.cleanse import validated
from wattwise.operators.households import known_households
from wattwise.streaming.files import landed_file_stream, read_batches, run_to_end, write_batch

USAGE_SCHEMA = "household_id string, month_start date, reading string, landed_at timestamp, energy_usage_kwh double"
ALERT_SCHEMA = "household_id string, month_start date, alerted_at timestamp, usage_kwh double"
DONE_SCHEMA = "last_batch bigint"


def usage_rows(landed: DataFrame) -> DataFrame:
    """Usable readings with the month they were taken in; `reading` stands for all values, alike for copies."""
    rows = known_households(validated(landed, ENERGY)).filter(~F.isnan("energy_usage_kwh"))
    reading = F.concat(*[F.hex(h) for h in values_hashes([c for c in rows.columns if c not in LINEAGE])])
    return rows.select("household_id", F.trunc("timestamp", "MM").alias("month_start"),
                       reading.alias("reading"), "landed_at", "energy_usage_kwh")


def first_crossings(usage: DataFrame, limit_kwh: float) -> DataFrame:
    """Per household and month, when its usage first exceeded the limit and what it was then.

    Copies of a reading count once, as first landed. Readings are summed per landing before they
    are put in order.
    """
    month = ["household_id", "month_start"]
    once = usage.groupBy(*month, "reading").agg(F.min("landed_at").alias("landed_at"), F.first("energy_usage_kwh").alias("kwh"))
    landings = once.groupBy(*month, "landed_at").agg(F.sum("kwh").alias("kwh"))
    total = F.sum("kwh").over(Window.partitionBy(*month).orderBy("landed_at"))
    return landings.withColumn("total", total).filter(F.col("total") > limit_kwh).groupBy(*month).agg(
        F.min("landed_at").alias("alerted_at"), F.min_by("total", "landed_at").alias("usage_kwh"))


def issue_alerts(spark: SparkSession, usage_dir: str, out_dir: str, limit_kwh: float) -> None:
    """Append the alerts that batches stored since the last finished run give rise to."""
    usage = read_batches(spark, usage_dir, USAGE_SCHEMA)
    last = usage.agg(F.max("batch_id")).first()[0]
    done = read_batches(spark, f"{out_dir}._done", DONE_SCHEMA).agg(F.max("last_batch")).first()[0]
    if last is None or last == done:
        return
    new = usage.filter(F.col("batch_id") > F.lit(-1 if done is None else done)).select("household_id", "month_start").distinct()
    issued = read_batches(spark, out_dir, ALERT_SCHEMA, before=last)
    due = new.join(issued, ["household_id", "month_start"], "left_anti")
    write_batch(first_crossings(usage.join(due, ["household_id", "month_start"], "left_semi"), limit_kwh), out_dir, last)
    write_batch(spark.createDataFrame([(last,)], DONE_SCHEMA), f"{out_dir}._done", last)


def monthly_usage_alerts(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 16, limit_kwh: float = 10.0) -> DataFrame:
    """Read the meter files that have landed, issue the alerts they cause, and return all alerts so far."""
    usage_dir = f"{out_dir}._usage"
    query = (landed_file_stream(spark, landing_dir, schema, files_per_trigger).writeStream
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(lambda rows, batch_id: write_batch(usage_rows(rows), usage_dir, batch_id))
             .trigger(availableNow=True).start())
    run_to_end(query)
    issue_alerts(spark, usage_dir, out_dir, limit_kwh)
    return read_batches(spark, out_dir, ALERT_SCHEMA).drop("batch_id")
