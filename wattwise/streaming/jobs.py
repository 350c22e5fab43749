"""Streaming jobs over landed meter and weather files, each restartable from its checkpoint.

* `ingest_new_files`: every landed file into a bronze folder exactly once (file sink).
* `daily_energy_totals`: the daily summary kept current as files land (every late row
  still counts toward its own day).
* `hourly_usage_watermarked`: hourly regional usage that closes an hour once readings
  more than a day newer have landed and drops later stragglers.
* `weather_first_copies`: weather observations without copies re-sent in later files.

All run with an available-now trigger: they process what has landed and stop; the next
run continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattwise.feeds import ENERGY
from wattwise.operators.cleanse import validated
from wattwise.operators.ingest import add_lineage, prior_max
from wattwise.sources.tables import table_exists
from wattwise.streaming.files import landed_file_stream, read_batches, run_to_end, write_batch

HOUR_SECONDS = 3600


# ---------------------------------------------------------------- ingest

def ingest_new_files(spark: SparkSession, landing_dir: str, schema: StructType, bronze_dir: str,
                     checkpoint_dir: str, files_per_trigger: int = 16) -> DataFrame:
    """Append every newly landed file to `bronze_dir` once, late rows included.

    The file sink records each committed batch in its own log, and the checkpoint
    records which files each batch read, so a stopped run resumes at the next file and
    a rerun with nothing new adds nothing. Returns the bronze folder's rows.
    """
    rows = add_lineage(landed_file_stream(spark, landing_dir, schema, files_per_trigger))
    q = (rows.writeStream.format("parquet").option("path", bronze_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.schema(rows.schema).parquet(bronze_dir)


# ---------------------------------------------------------------- daily totals

def daily_energy_totals(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str,
                        checkpoint_dir: str, files_per_trigger: int = 16) -> DataFrame:
    """Daily households, usage and peak demand over cleaned readings, kept current.

    Each batch stores its usage per date and household, then appends the totals of the dates
    it touched, tagged with the batch id. The current table is the latest update of every date.
    """
    days_dir, updates_dir = f"{out_dir}/household_days", f"{out_dir}/daily_updates"
    q = (landed_file_stream(spark, landing_dir, schema, files_per_trigger).writeStream
         .option("checkpointLocation", f"{checkpoint_dir}/days")
         .foreachBatch(lambda df, batch_id: daily_batch(spark, df, batch_id, days_dir, updates_dir))
         .trigger(availableNow=True).start())
    run_to_end(q)
    return latest_per_key(read_batches(spark, updates_dir, DAILY_SCHEMA), ["consumption_date"]).select(
        "consumption_date", "total_households", "total_energy_usage", "peak_demand")


DAILY_SCHEMA = "consumption_date date, total_households bigint, total_energy_usage double, peak_demand double"


def daily_batch(spark: SparkSession, batch: DataFrame, batch_id: int, days_dir: str, updates_dir: str) -> None:
    """Store one batch's usage per date and household, and append the new totals of its dates.

    The stored rows are sorted by date, so that reading back the touched dates skips the others.
    """
    per_household = ["consumption_date", "household_id"]
    rows = validated(batch, ENERGY).withColumn("consumption_date", F.to_date("timestamp"))
    days = rows.groupBy(*per_household).agg(F.sum("energy_usage_kwh").alias("usage"), F.max("peak_demand_kw").alias("peak"))
    write_batch(days.sortWithinPartitions("consumption_date"), days_dir, batch_id)
    stored = read_batches(spark, days_dir, "consumption_date date, household_id string, usage double, peak double", before=batch_id + 1)
    touched = [r[0] for r in stored.filter(F.col("batch_id") == F.lit(batch_id)).select("consumption_date").distinct().collect()]
    households = stored.filter(F.col("consumption_date").isin(touched)).groupBy(*per_household).agg(F.sum("usage").alias("usage"), F.max("peak").alias("peak"))
    totals = households.groupBy("consumption_date").agg(
        F.count("household_id").alias("total_households"), F.sum("usage").alias("total_energy_usage"), F.max("peak").alias("peak_demand"))
    write_batch(totals, updates_dir, batch_id)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent update (highest batch id) of every key."""
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- hourly, watermarked

OPEN_SCHEMA = ("region_name string, window_start timestamp, readings bigint, usage_sum double, "
               "usage_values bigint, usage_nan boolean")
CLOSED_SCHEMA = "region_name string, window_start timestamp, readings bigint, total_usage double"
META_SCHEMA = "max_event_time timestamp"
FLUSHED_SCHEMA = "last_batch bigint"
AT_END = -1


def _window_rows(rows: DataFrame) -> DataFrame:
    ws = F.date_trunc("hour", "timestamp")
    u = F.col("energy_usage_kwh")
    return rows.groupBy("region_name", ws.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.when(~F.isnan(u), u)).alias("usage_sum"),
        F.count(F.when(~F.isnan(u), u)).alias("usage_values"),
        F.max(F.isnan(u)).alias("usage_nan"),
    )


def _merge_open(a: DataFrame, b: DataFrame) -> DataFrame:
    both = a.unionByName(b)
    return both.groupBy("region_name", "window_start").agg(
        F.sum("readings").alias("readings"), F.sum("usage_sum").alias("usage_sum"),
        F.sum("usage_values").alias("usage_values"), F.max("usage_nan").alias("usage_nan"),
    )


def _closed(df: DataFrame) -> DataFrame:
    total = F.when(F.col("usage_nan"), F.lit(float("nan"))).when(F.col("usage_values") > 0, F.col("usage_sum"))
    return df.select("region_name", "window_start", F.col("readings").cast("bigint"), total.alias("total_usage"))


def hourly_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, out_dir: str,
                 delay_hours: float = 24.0) -> None:
    """Process one micro-batch of landed meter files in landing order.

    The watermark in force for a file is the latest reading time of all earlier files
    minus the delay (earlier batches' maximum from the state, earlier files of this
    batch by a prefix scan over the batch's files). A row counts if its hour ends after
    its file's watermark. Hours that end at or before the watermark after this batch are
    appended to the output; the others stay open in the state for later batches.
    """
    prev_meta = read_batches(spark, f"{state_dir}/meta", META_SCHEMA, before=batch_id)
    prev_batch = prev_meta.agg(F.max("batch_id")).first()[0]
    prev_max = prev_meta.agg(F.max("max_event_time")).first()[0]
    if prev_batch is not None:
        open_prev = read_batches(spark, f"{state_dir}/open", OPEN_SCHEMA).filter(F.col("batch_id") == F.lit(prev_batch)).drop("batch_id")
    else:
        open_prev = spark.createDataFrame([], OPEN_SCHEMA)

    rows = validated(batch, ENERGY).select("region_name", "timestamp", "energy_usage_kwh", "source_file", "landed_at").persist()
    files = rows.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"), F.max("timestamp").alias("file_max"))
    files = prior_max(files, "file_max")
    delay = F.expr(f"INTERVAL {int(delay_hours * 3600)} SECONDS")
    before = F.greatest(F.col("prior_max"), F.lit(prev_max).cast("timestamp")) if prev_max is not None else F.col("prior_max")
    files = files.select("source_file", (before - delay).alias("watermark"))
    window_end = F.date_trunc("hour", "timestamp") + F.expr(f"INTERVAL {HOUR_SECONDS} SECONDS")
    counted = rows.join(files, "source_file", "left").filter(F.col("watermark").isNull() | (window_end > F.col("watermark")))

    merged = _merge_open(open_prev, _window_rows(counted)).persist()
    batch_max = rows.agg(F.max("timestamp")).first()[0]
    new_max = max([t for t in (prev_max, batch_max) if t is not None], default=None)
    if new_max is not None:
        wm = F.lit(new_max).cast("timestamp") - delay
        closes = (F.col("window_start") + F.expr(f"INTERVAL {HOUR_SECONDS} SECONDS")) <= wm
        write_batch(_closed(merged.filter(closes)), out_dir, batch_id)
        write_batch(merged.filter(~closes), f"{state_dir}/open", batch_id)
    else:
        write_batch(merged, f"{state_dir}/open", batch_id)
    write_batch(spark.createDataFrame([(new_max,)], META_SCHEMA), f"{state_dir}/meta", batch_id)
    merged.unpersist()
    rows.unpersist()


def hourly_usage_watermarked(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str,
                             checkpoint_dir: str, files_per_trigger: int = 16, flush: bool = True) -> DataFrame:
    """Hourly regional readings and usage as files land; see `hourly_batch` for the rules.

    With `flush`, hours still open when the input ends are appended too, as the batch
    AT_END. If files land after all, the next run that flushes replaces them; a run
    without new files writes nothing.
    """
    stream = landed_file_stream(spark, landing_dir, schema, files_per_trigger)
    state_dir, closed_dir = f"{out_dir}/_state", f"{out_dir}/closed"
    q = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda df, batch_id: hourly_batch(spark, df, batch_id, state_dir, closed_dir))
         .trigger(availableNow=True).start())
    run_to_end(q)
    last = read_batches(spark, f"{state_dir}/meta", META_SCHEMA).agg(F.max("batch_id")).first()[0]
    flushed = read_batches(spark, f"{state_dir}/flushed", FLUSHED_SCHEMA).agg(F.max("last_batch")).first()[0]
    if flush and last != flushed:
        still_open = read_batches(spark, f"{state_dir}/open", OPEN_SCHEMA).filter(F.col("batch_id") == F.lit(last))
        write_batch(_closed(still_open.drop("batch_id")), closed_dir, AT_END)
        write_batch(spark.createDataFrame([(last,)], FLUSHED_SCHEMA), f"{state_dir}/flushed", last)
    closed = read_batches(spark, closed_dir, CLOSED_SCHEMA)
    return (closed if flush else closed.filter(F.col("batch_id") != AT_END)).drop("batch_id")


# ---------------------------------------------------------------- first copies

LINEAGE_ORDER = ("landed_at", "source_file")
LAST_FILE_SCHEMA = "landed_at timestamp, source_file string"


def first_copies_batch(spark: SparkSession, updates: DataFrame, batch_id: int, out_dir: str,
                       columns: list[str], value_cols: list[str]) -> None:
    """Append the copy groups first seen in this batch, each as its earliest copy.

    `updates` holds the groups this batch touched with their earliest (`__first`) and
    latest (`__last`) copy so far, kept by Spark's state store; they are few next to
    the rows they summarize. Files arrive in landing
    order, so a group is new exactly when its earliest copy is later than every file of
    earlier batches; that bound is the batch-keyed record of the latest file seen.
    """
    seen = read_batches(spark, f"{out_dir}._last_file", LAST_FILE_SCHEMA, before=batch_id)
    prev = seen.agg(F.max(F.struct(*LINEAGE_ORDER)).alias("m")).first()[0]
    # The touched groups are staged once (batch-keyed), so the steps below read them
    # back instead of re-running the stateful aggregate.
    staged = f"{out_dir}._updates"
    write_batch(updates, staged, batch_id)
    updates = spark.read.parquet(staged).filter(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")
    new = updates
    if prev is not None:
        bound = F.struct(*[F.lit(prev[i]).cast(t).alias(c) for i, (c, t) in enumerate(
            [("landed_at", "timestamp"), ("source_file", "string")])])
        new = updates.filter(F.col("__first") > bound)
    rows = new.select(*[F.col(f"__first.{c}").alias(c) if c in LINEAGE_ORDER else F.col(c) for c in columns])
    write_batch(rows, out_dir, batch_id)
    latest = updates.agg(F.max("__last").alias("m")).first()[0]
    last = latest if latest is not None else prev
    record = [(last[0], last[1])] if last is not None else []
    write_batch(spark.createDataFrame(record, LAST_FILE_SCHEMA), f"{out_dir}._last_file", batch_id)


def weather_first_copies(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str,
                         checkpoint_dir: str, files_per_trigger: int = 16) -> DataFrame:
    """Weather observations as they land, without copies re-sent in later files.

    Copies are rows equal in every column but the lineage (NULL equals NULL); each copy
    group is written once, as its earliest landed copy (landing time, then file name).
    The per-group state lives in the streaming aggregate's state store, partitioned by
    group, so no batch rescans the output.
    """
    columns = schema.fieldNames()
    value_cols = [c for c in columns if c not in LINEAGE_ORDER]
    stream = landed_file_stream(spark, landing_dir, schema, files_per_trigger)
    lineage = F.struct(*LINEAGE_ORDER)
    groups = stream.groupBy(*value_cols).agg(F.min(lineage).alias("__first"), F.max(lineage).alias("__last"))
    q = (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda df, batch_id: first_copies_batch(spark, df, batch_id, out_dir, columns, value_cols))
         .trigger(availableNow=True).start())
    run_to_end(q)
    if not table_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out_dir).drop("batch_id").select(*columns)
